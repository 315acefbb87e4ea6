"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans import (
    catalog,
    change_history,
    feeds,
    hourly_sales,
    join_audits,
    keyed_store,
    lookups,
    models,
    offsets,
    paid_feed,
    paid_lines,
    reconciliation,
    sales_reports,
)
from tillstream.streaming import (
    alerts,
    changes,
    dedup,
    drills,
    net_sales,
    panes,
    readers,
    refiring,
    sales_boards,
    whole_orders,
)
from tillstream.streaming import hourly_sales as live_hourly_sales
from tillstream.streaming import keyed_store as live_keyed_store
from tillstream.streaming import lookups as live_lookups
from tillstream.streaming import paid_lines as live_paid_lines

_BATCH_MODULES = (
    paid_lines,
    hourly_sales,
    reconciliation,
    join_audits,
    feeds,
    paid_feed,
    offsets,
    lookups,
    change_history,
    sales_reports,
    catalog,
    models,
    keyed_store,
)
_STREAMING_MODULES = (
    live_paid_lines,
    live_hourly_sales,
    net_sales,
    sales_boards,
    changes,
    live_lookups,
    panes,
    refiring,
    alerts,
    dedup,
    whole_orders,
    readers,
    live_keyed_store,
    drills,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name in module.__all__
}
