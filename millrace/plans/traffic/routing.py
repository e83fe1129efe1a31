"""Route traffic counter files to feature jobs by field count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from millrace.operators.joins import balanced_join
from millrace.plans.traffic import vectors
from millrace.plans.traffic.readings import FIELDS, MEASURED_FIELDS
from millrace.sinks.folders import write_parquet
from millrace.sources.csv_files import get_first_lines, parse_csv_lines
from millrace.workspace import materialize

REFUSED = "refused"
_ROUTES = {
    "pca": (FIELDS, vectors.write_pca_features),
    "scaled": (MEASURED_FIELDS, vectors.write_scaled_features),
}


def route_files(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Run each feature job on files with a matching field count and return per-file line counts.

    A file's ``width`` is the field count of its first non-blank line. Files with four fields go to
    ``pca``, those with three to ``scaled``, and the rest are ``refused``. Lines are never padded or
    truncated: any that differ from the file's width go to ``quarantine_path/lines`` before fitting.
    Each job writes to a subdirectory named after its route under both paths.
    """
    widths = parse_csv_lines(get_first_lines(lines), []).selectExpr(
        "file_id", "field_count AS width"
    )
    route_exprs = (
        when(col("width") == len(job[0]), name) for name, job in _ROUTES.items()
    )
    routes_df = materialize(
        widths.withColumn("route", coalesce(*route_exprs)), "file-widths"
    )
    reason = (
        when(isnull("field_count"), "bad_quotes")
        .when(isnull("route"), "refused_file")
        .when(col("field_count") != col("width"), "bad_field_count")
    )
    routed_df = balanced_join(
        parse_csv_lines(lines, FIELDS), routes_df, "file_id"
    ).withColumns(
        {"reason": reason, "line_text": when(reason.isNotNull(), col("line_text"))}
    )
    checked_df = materialize(
        routed_df.withColumnRenamed("line_id", "reading_id"), "checked-lines"
    )
    invalid_df = checked_df.dropna(subset="reason").select(
        "reading_id", "file_id", "reason", "line_text"
    )
    write_parquet(
        invalid_df.withColumnRenamed("reading_id", "line_id"),
        f"{quarantine_path}/lines",
    )

    status = when(isnull("reason"), "accepted").otherwise("quarantined")
    all_files_df = lines.select("file_id", lit(None))
    status_df = checked_df.select("file_id", status.alias("kind")).union(all_files_df)
    for route, (fields, write_features) in _ROUTES.items():
        accepted_df = checked_df.where(isnull("reason") & (col("route") == route))
        paths = f"{output_path}/{route}", f"{quarantine_path}/{route}"
        features_df = write_features(accepted_df.select("reading_id", *fields), *paths)
        used_df = accepted_df.join(features_df, "reading_id", "left_semi")
        status_df = status_df.union(used_df.select("file_id", lit("used")))

    counts_df = status_df.groupBy("file_id").agg(
        count_if(col("kind") == "accepted").alias("accepted_lines"),
        count_if(col("kind") == "quarantined").alias("quarantined_lines"),
        count_if(col("kind") == "used").alias("feature_rows"),
    )
    report_df = counts_df.join(routes_df, "file_id", "left").fillna({"route": REFUSED})
    return report_df.select("file_id", "width", "route", *counts_df.columns[1:])
