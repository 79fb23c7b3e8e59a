"""Streaming job that scores requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from duewatch.operators.summaries import union_by_name
from duewatch.plans.inputs import load_deployed_package
from duewatch.sources.batch_table import BatchTable, write_batch_to_tables
from duewatch.sources.reports import Output
from duewatch.sources.storage import materialize
from duewatch.streaming.runner import read_table_stream, deduplicate_stream, run

REQUESTS_SCHEMA = "request_id long, received_at timestamp, body string"


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
    package_path: str | None = None,
) -> DataFrame:
    """Score or reject each request exactly once, even if it arrives late or is redelivered."""
    output = Output(spark, output_dir)
    id_cols = ["request_id", "received_at"]
    scored_table, rejected_table = (
        BatchTable(spark, output.path(name))
        for name in ("scored_requests", "refused_requests")
    )

    def write_responses(batch_df: DataFrame, batch_id: int) -> None:
        responses_df = materialize(batch_df)
        scored_df = responses_df.filter("status = 'scored'").drop("model_name")
        rejected_df = responses_df.filter("status != 'scored'").select(
            *id_cols, "status"
        )
        write_batch_to_tables(
            batch_id, {scored_table: scored_df, rejected_table: rejected_df}
        )

    requests_df = deduplicate_stream(
        read_table_stream(spark, data_dir, "score_requests", REQUESTS_SCHEMA),
        "request_id",
    )
    responses_df = load_deployed_package(spark, data_dir, package_path).answer_requests(
        requests_df, "body", id_cols
    )
    run(responses_df, write_responses, output, "request_scoring", follow)
    return union_by_name([scored_table.read(), rejected_table.read()])
