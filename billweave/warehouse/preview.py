"""Preview the impact of a cutoff or exchange rate change on a stored build before applying it."""

from pyspark.sql import DataFrame

from billweave.config import BillingConfig
from billweave.functions.expressions import literal, aliased_columns, is_in
from billweave.operators.reshape import sum_by_key, union_by_name, union_with_label
from billweave.plans.invoices import apply_exchange_rates
from billweave.plans.ledger import MARTS, QUARANTINE, STAGING, Ledger
from billweave.quality.suites import COLUMN_SEVERITY, run_layer_checks
from billweave.sources.store import Store, Written
from billweave.warehouse.builds import BUILD_STEPS, CHECK_RESULTS, VIEW_ROW_COUNTS

# Relations that depend on each setting, directly or transitively.
_REVENUE_RELATIONS = (
    "int_paid_invoices",
    "int_month_spine",
    "subscription_billing",
    *MARTS,
)
_DOWNSTREAM_RELATIONS = {
    "cutoff": ("stg_customers", "stg_subscriptions", *_REVENUE_RELATIONS),
    "eur_rates": (
        "matched_invoices",
        "base_invoices",
        "stg_invoices",
        "rej_invoices",
        *_REVENUE_RELATIONS,
    ),
}

# Relations in which each invoice's rows are independent of all other invoices.
_INVOICE_RELATIONS = (
    "base_invoices",
    "stg_invoices",
    "rej_invoices",
    "int_paid_invoices",
)


def preview_change(baseline: Ledger, config: BillingConfig, store: Store) -> DataFrame:
    """Rebuild the relations downstream of the changed settings and count added and removed rows per relation.

    Writes to ``store`` the rebuilt relations, the ``check_results`` of the checks that read them, and a
    ``<name>_changes`` diff per relation: each differing row with its count delta in ``surplus``, negative if removed.
    """
    changed_settings = [
        setting
        for setting in _DOWNSTREAM_RELATIONS
        if getattr(config, setting) != getattr(baseline.config, setting)
    ]
    to_rebuild = {
        name for setting in changed_settings for name in _DOWNSTREAM_RELATIONS[setting]
    }
    candidate = baseline.under(config, outdated={*to_rebuild, "layer_counts"})
    if "matched_invoices" in to_rebuild:
        # Parsing and matching do not depend on the config, so just apply the new rates to the baseline's invoices.
        candidate = candidate.using(
            {
                "matched_invoices": apply_exchange_rates(
                    baseline.matched_invoices, config.eur_rates
                )
            }
        )
    tables: dict[str, Written] = {}
    for relations, _ in BUILD_STEPS:
        step_outputs = store.write_all(
            {name: candidate[name] for name in relations if name in to_rebuild}
        )
        candidate = candidate.using(
            {name: store.scan(written) for name, written in step_outputs.items()}
        )
        tables |= step_outputs

    relations = (*STAGING, *QUARANTINE, *MARTS)
    to_compare = [name for name in relations if name in to_rebuild]
    full_ledgers = (baseline, candidate)
    is_affected = _is_affected(baseline.config, config)
    filtered_ledgers = [
        ledger.using({"matched_invoices": ledger.matched_invoices.filter(is_affected)})
        for ledger in full_ledgers
    ]
    result_tables = {
        f"{name}_changes": _differences(
            *(
                ledger[name]
                for ledger in (
                    filtered_ledgers if name in _INVOICE_RELATIONS else full_ledgers
                )
            )
        )
        for name in to_compare
    }
    layer_results = (
        run_layer_checks(candidate, layer, reading=to_rebuild)
        for layer in COLUMN_SEVERITY
    )
    if check_dfs := [df for df in layer_results if df is not None]:
        result_tables[CHECK_RESULTS] = union_by_name(check_dfs)
    store.publish({**tables, **result_tables}, dropping=list(store.tables))

    def get_row_counts(name: str) -> DataFrame:
        source_df = baseline.layer_counts if name in VIEW_ROW_COUNTS else baseline[name]
        counts_df = source_df.select(
            *aliased_columns(
                baseline_rows=VIEW_ROW_COUNTS.get(name, "1"),
                added_rows="0L",
                removed_rows="0L",
            )
        )
        if name not in to_compare:
            return counts_df
        delta_columns = aliased_columns(
            added_rows="greatest(surplus, 0)", removed_rows="greatest(-surplus, 0)"
        )
        return union_by_name(
            [counts_df, store.read(f"{name}_changes").select(*delta_columns)]
        )

    labelled_df = union_with_label(
        "relation_name", {name: get_row_counts(name) for name in relations}
    )
    return sum_by_key(["relation_name"], labelled_df).select(
        "relation_name",
        *aliased_columns(rebuilt=is_in("relation_name", to_compare)),
        "baseline_rows",
        *aliased_columns(candidate_rows="baseline_rows + added_rows - removed_rows"),
        "added_rows",
        "removed_rows",
    )


def _is_affected(before: BillingConfig, after: BillingConfig) -> str:
    """Return a SQL predicate for invoices with a changed rate or dated between the cutoffs. Others are unaffected."""
    changed_currencies = sorted(
        {code for code, _ in before.eur_rates.items() ^ after.eur_rates.items()}
    )
    min_cutoff, max_cutoff = map(literal, sorted([before.cutoff, after.cutoff]))
    return f"{is_in('currency', changed_currencies)} OR (invoice_date > {min_cutoff} AND invoice_date <= {max_cutoff})"


def _differences(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    signed_df = union_by_name(
        [baseline.selectExpr("*", "-1 AS sign"), candidate.selectExpr("*", "1 AS sign")]
    )
    return (
        signed_df.groupBy(*baseline.columns)
        .agg(*aliased_columns(surplus="sum(sign)"))
        .filter("surplus <> 0")
    )
