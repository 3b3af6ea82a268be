"""Event history exports. Each job reads its output files back and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.documents import session_documents
from footfall.operators.ranking import number_rows
from footfall.plans import sql
from footfall.plans.inputs import read_history, build_stored_history
from footfall.sources.exports import Export, csv_export, document_export
from footfall.sources.scratch import resolve_output_folder, scratch_scope
from footfall.vocabulary import NONE_LABEL


def export_sessionized_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sessionized history as CSV that a database can bulk-load without loss."""
    export = csv_export(spark, resolve_output_folder(spark, output_dir))
    export.replace(build_stored_history(spark, data_dir))
    return export.read()


EXPORT_SESSIONIZED_CSV_SQL = f"""
    SELECT {sql.STORED_COLUMNS} FROM ({sql.sessionize_query(sql.DISTINCT_HISTORY)})
"""


def export_session_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sessions as nested JSON documents of up to 100 events and return a summary of each."""
    export = document_export(spark, resolve_output_folder(spark, output_dir))
    export.replace(session_documents(read_history(spark, data_dir)))
    event_types = F.transform(
        "events", lambda event: F.coalesce(event["type"], F.lit(NONE_LABEL))
    )
    return export.read().withColumns(
        {"events": F.size("events").cast("bigint"), "event_types": event_types}
    )


EXPORT_SESSION_DOCUMENTS_SQL = f"""
    SELECT customer_id, session_id, (place - 1) // 100 + 1 AS chunk_no, session_start, session_end,
        count(*) AS events, list(coalesce(event_type, '(none)') ORDER BY place) AS event_types
    FROM (SELECT *, row_number() OVER ({sql.SESSION_WINDOW}) AS place FROM ({sql.sessionize_query()}))
    JOIN ({sql.SESSIONS}) USING (customer_id, session_id)
    GROUP BY ALL
"""


def customer_timeline_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all events sorted by customer and time, with global and per-customer row numbers.

    Reading the files in filename order preserves the sort order.
    """
    sort_columns = ["customer_id", "timestamp", "id"]
    with scratch_scope():
        timeline = number_rows(
            read_history(spark, data_dir).select(*sort_columns, "event_type"),
            sort_columns,
        )
        timeline = timeline.withColumnRenamed("key_row_no", "event_no")
        export = Export(
            spark, resolve_output_folder(spark, output_dir), "timeline", timeline.schema
        )
        export.replace(timeline)
    return export.read()


CUSTOMER_TIMELINE_EXPORT_SQL = f"""
    SELECT row_no, row_number() OVER (PARTITION BY customer_id ORDER BY row_no) AS event_no,
        customer_id, timestamp, id, event_type
    FROM (
        SELECT *, row_number() OVER (ORDER BY customer_id, timestamp, id) AS row_no
        FROM ({sql.HISTORY})
    )
"""
