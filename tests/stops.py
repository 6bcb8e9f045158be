"""Fault injection for testing that a job resumes after failing just before or after a publish."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from billweave.sources.store import Store


@contextmanager
def stopped_at_publication(number: int, *, just_after: bool = False) -> Iterator[None]:
    """Inject a failure at ``Store.publish`` call ``number`` (1-based) and assert that the block raises it.

    The failure occurs just before publishing, or just after if ``just_after`` is set.
    """
    original_publish = Store.publish
    call_counter = count(1)

    def publish_with_failure(store, *tables, **metadata):
        should_fail = next(call_counter) == number
        if just_after or not should_fail:
            original_publish(store, *tables, **metadata)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "publish", publish_with_failure)
        yield
