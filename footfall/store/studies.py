"""The session timeout study. It reads raw log lines because it runs before any table is loaded."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleaning import rejects, prepare_lines_for_load
from footfall.operators.timeouts import timeout_study
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import overwrite_table

logger = logging.getLogger(__name__)


@scratch_scope()
def publish_timeout_study(
    lines: DataFrame, folder: str, min_timeout: int, max_timeout: int
) -> DataFrame:
    """Write the timeout study's histograms and any skipped lines to ``folder``."""
    parsed_df = materialize(
        prepare_lines_for_load(lines).select(
            "file_name", "outcome", "line", "id", "customer_id", "timestamp"
        )
    )
    skipped_count = overwrite_table(
        rejects(parsed_df, "file_name", "line"), f"{folder}/skipped_lines"
    ).count()
    if skipped_count:
        logger.warning(
            "Skipped %d unusable lines; see %s/skipped_lines", skipped_count, folder
        )
    events = parsed_df.where(F.col("outcome") == "kept")
    return overwrite_table(
        timeout_study(events, min_timeout, max_timeout), f"{folder}/histograms"
    )
