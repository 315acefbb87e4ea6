"""Per-window output of the join between header and line payments."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.payments import header_payments, select_line_payments
from tillstream.operators.window_join import explode_shared_windows
from tillstream.settings import DEFAULTS, Settings
from tillstream.sinks.output import Output
from tillstream.sources.tables import HEADER_FEED, LINE_FEED
from tillstream.streaming.feeds import open_payments
from tillstream.streaming.runner import Stage, run

__all__ = ["window_join_panes_stream"]


def window_join_panes_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append each header/line payment pair to the ``panes`` log, once for every window that contains both.

    Rows are not deduplicated, so the log shows the contents of each window of the paid-line join. With the default
    windows, a header and a line in the same second produce two or three rows. A payment is retained until its last
    window is ``lateness_seconds`` old.
    """
    out = Output(spark, output)
    lines = select_line_payments(open_payments(source, out, settings, LINE_FEED))
    headers = header_payments(open_payments(source, out, settings, HEADER_FEED))
    panes = explode_shared_windows(lines, headers, settings)
    log = out.log("panes", panes.schema)
    run(out, settings, Stage("panes", panes, log.append))
    return log.read()
