"""Write-audit-publish workflow: build the warehouse, run quality checks, and publish only if they pass."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from billweave.config import BillingConfig
from billweave.functions.expressions import literal, record
from billweave.operators.skew import HotKeys
from billweave.plans.ledger import LAYERS, MARTS, QUARANTINE, STAGING, Ledger
from billweave.quality.checks import Sampler
from billweave.quality.suites import ERROR, run_layer_checks
from billweave.schemas import RAW_COLUMNS
from billweave.session import run_concurrently
from billweave.sources.store import Store, Tables, Written
from billweave.warehouse import names
from billweave.warehouse.raw_layer import expose_raw_layer
from billweave.warehouse.samples import BuildSamples

CHECK_RESULTS = "check_results"

# Each step lists the relations to materialize and the completed layers to check; work within a step runs
# concurrently. The first two steps parse every date and number. Relations not listed here are views.
BUILD_STEPS = (
    (["base_subscriptions"], []),
    (["matched_invoices", "stg_customers"], ["source"]),
    (["int_month_spine", "subscription_billing", "fct_mrr_monthly_by_plan"], []),
    (["layer_counts", "dim_customer_ltv", "fct_churn_monthly"], ["staging"]),
    ([], ["mart"]),
)

# Row count of each non-materialized relation, as a SQL expression over the build's ``layer_counts``.
VIEW_ROW_COUNTS = {
    "base_invoices": "stg_i + rej_i",
    "stg_subscriptions": "stg_s",
    "stg_invoices": "stg_i",
    "int_paid_invoices": "paid",
    "rej_subscriptions": "rej_s",
    "rej_invoices": "rej_i",
}

_STORED_STAGING = (
    "base_subscriptions",
    "matched_invoices",
    "stg_customers",
    "int_month_spine",
)

_STAGED = "staged"
_LATEST = "latest"
_PUBLISHED = "published"


@dataclass(frozen=True)
class Build:
    """A materialized build and its check results. Not visible to readers until committed by ``Warehouse.record``."""

    ledger: Ledger
    tables: Mapping[str, Written]
    check_results: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        """True if no error-level check failed."""
        return self.failed_checks == 0

    def inventory(self) -> DataFrame:
        """Return the layer, kind (table or view) and row count of each of the twelve relations."""
        count_exprs = {
            name: f"{written.rows}L" for name, written in self.tables.items()
        } | VIEW_ROW_COUNTS
        relation_structs = (
            record(
                relation_name=literal(name),
                layer=literal(layer),
                kind=literal("table" if name in MARTS else "view"),
                row_count=count_exprs[name],
            )
            for layer, relations in LAYERS.items()
            for name in relations
        )
        return self.ledger.layer_counts.selectExpr(
            f"inline(array({', '.join(relation_structs)}))"
        )


class Warehouse:
    """Manages two builds in one store: the latest, for inspection, and the last published one, for readers.

    Both builds' ledgers read the raw tables from the store's most recent sync. ``schemas`` maps each layer
    (raw, staging, quarantine and marts) to the catalog schema that holds its persistent views.
    """

    def __init__(
        self, store: Store, schemas: names.Schemas = names.DEFAULT_SCHEMAS
    ) -> None:
        self.store = store
        self.schemas = schemas

    def build(self, ledger: Ledger, *, publish: bool = True) -> Build:
        """Build and check a ledger, publish it if requested and no error-level check fails, and refresh the views."""
        build = self.prepare(ledger)
        self.record(build, publish=publish)
        self.expose(build.ledger.hot_subscriptions)
        return build

    def prepare(self, ledger: Ledger) -> Build:
        """Write a build and its check results. A malformed date or number raises an error."""
        tables: dict[str, Written] = {}
        check_outputs: list[Written] = []
        samples = BuildSamples(self.store)
        ledger = ledger.spreading(samples.hot_subscriptions(ledger))
        for relations, layers in BUILD_STEPS:
            step_outputs = self._run_step(
                ledger, relations, layers, partial(samples.of, ledger)
            )
            check_outputs += [step_outputs.pop(layer) for layer in layers]
            tables |= step_outputs
            ledger = ledger.using(
                {
                    name: self.store.scan(written)
                    for name, written in step_outputs.items()
                }
            )
        tables |= samples.written
        tables[CHECK_RESULTS] = reduce(Written.extended_by, check_outputs)
        results_df = self.store.scan(tables[CHECK_RESULTS])
        return Build(
            ledger,
            tables,
            results_df,
            results_df.filter(f"status = {literal(ERROR)}").count(),
        )

    def record(
        self,
        build: Build,
        *,
        publish: bool = True,
        along_with: Tables | None = None,
        **notes,
    ) -> None:
        """Atomically commit the build as the latest and, if it passed and ``publish`` is set, the published one."""
        roles = (
            [_STAGED, _LATEST, _PUBLISHED]
            if publish and build.passed
            else [_STAGED, _LATEST]
        )
        tables = {
            f"{role}.{name}": written
            for role in roles
            for name, written in build.tables.items()
        }
        config_json = build.ledger.config.to_json()
        self.store.publish(
            {**tables, **(along_with or {})},
            **dict.fromkeys(roles, config_json),
            **notes,
        )

    def record_without_marts(
        self, ledger: Ledger | None, *, along_with: Tables, **notes
    ) -> None:
        """Update staging after a sync that cannot produce valid marts. ``ledger`` is None if values are malformed."""
        tables = {}
        for relations, _ in BUILD_STEPS if ledger else ():
            step_outputs = self._run_step(
                ledger, [name for name in relations if name in _STORED_STAGING], []
            )
            ledger = ledger.using(
                {
                    name: self.store.scan(written)
                    for name, written in step_outputs.items()
                }
            )
            tables |= {
                f"{_STAGED}.{name}": written for name, written in step_outputs.items()
            }
        stale_tables = [
            name for name in self.store.tables if name.startswith(f"{_STAGED}.")
        ]
        notes[_STAGED] = ledger and ledger.config.to_json()
        self.store.publish({**tables, **along_with}, dropping=stale_tables, **notes)

    def latest(self) -> Ledger | None:
        """Return the most recent build, regardless of its check results."""
        return self._ledger(_LATEST)

    def published(self) -> Ledger | None:
        """Return the build that readers should use, or None if no build has been published."""
        return self._ledger(_PUBLISHED)

    def check_results(self) -> DataFrame:
        """Return one row per check of the most recent build."""
        return self.store.read(f"{_LATEST}.{CHECK_RESULTS}")

    def latest_marts(self) -> list[Written]:
        """Return the storage locations of the most recent build's marts."""
        return [self.store.tables[f"{_LATEST}.{name}"] for name in MARTS]

    def report_store(self) -> Store:
        """Return the store for the report extract of the published marts."""
        return self.side_store("report")

    def side_store(self, name: str) -> Store:
        """Return a separate store under the warehouse folder. Writes to it do not affect any build."""
        return Store(self.store.spark, self.store.folder.path(name))

    def readable_relations(self) -> list[str]:
        """Return the relations whose catalog views can be queried."""
        raw_tables = [name for name in RAW_COLUMNS if name in self.store]
        staged_relations = (
            (*STAGING, *QUARANTINE) if self.store.notes.get(_STAGED) else ()
        )
        return [
            *raw_tables,
            *staged_relations,
            *(MARTS if _PUBLISHED in self.store.notes else ()),
        ]

    def expose(self, hot_subscriptions: HotKeys | None = None) -> None:
        """Refresh the catalog views and register the relations as temp views in this session.

        Mart views read the published build. The staging, quarantine and ``check_results`` temp views read the
        latest build, whose marts are registered as ``candidate_<mart>`` even if its checks failed. Its invoices
        are resampled for skewed keys unless ``hot_subscriptions`` is given.
        """
        self._update_lasting_names()
        latest, published = self.latest(), self.published()
        views = {}
        if latest:
            latest = latest.spreading(hot_subscriptions or latest.hot_subscriptions)
            views |= {name: latest[name] for name in (*STAGING, *QUARANTINE)}
            views |= {f"candidate_{name}": latest[name] for name in MARTS}
            views[CHECK_RESULTS] = self.check_results()
        if published:
            views |= {name: published[name] for name in MARTS}
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _update_lasting_names(self) -> None:
        store = self.store

        def build_table_statements(
            role: str, relations: tuple[str, ...]
        ) -> dict[str, str]:
            return {
                name: names.stored_table_statement(
                    store, store.tables[f"{role}.{name}"]
                )
                for name in relations
            }

        if all(name in store for name in RAW_COLUMNS):
            expose_raw_layer(store, self.schemas)
        if config_json := store.notes.get(_STAGED):
            cutoff = BillingConfig.from_json(config_json).cutoff
            statements = names.staging_statements(
                build_table_statements(_STAGED, _STORED_STAGING), cutoff
            )
            names.create_views(store, self.schemas, statements, cutoff)
        elif _STAGED in store.notes:
            empty_ledger = Ledger(lambda name: store.read(name).limit(0))
            reason = "The raw layer holds a malformed value"
            statements = {
                name: names.failing_statement(empty_ledger[name], reason)
                for name in (*STAGING, *QUARANTINE)
            }
            names.create_views(store, self.schemas, statements)
        if config_json := store.notes.get(_PUBLISHED):
            names.create_views(
                store,
                self.schemas,
                build_table_statements(_PUBLISHED, MARTS),
                BillingConfig.from_json(config_json).cutoff,
            )

    def _run_step(
        self,
        ledger: Ledger,
        relations: list[str],
        layers: list[str],
        sampler: Sampler | None = None,
    ) -> dict[str, Written]:
        def write(name: str, table: str) -> Written:
            df = (
                run_layer_checks(ledger, name, sample=sampler)
                if table == CHECK_RESULTS
                else ledger[name]
            )
            return self.store.write(table, df)

        targets = {name: name for name in relations} | dict.fromkeys(
            layers, CHECK_RESULTS
        )
        return run_concurrently(self.store.spark, write, targets)

    def _ledger(self, role: str) -> Ledger | None:
        if role not in self.store.notes:
            return None
        table_names = (
            name
            for relations, _ in BUILD_STEPS
            for name in relations
            if f"{role}.{name}" in self.store
        )
        tables = {name: self.store.read(f"{role}.{name}") for name in table_names}
        return Ledger(
            self.store.read, BillingConfig.from_json(self.store.notes[role]), tables
        )
