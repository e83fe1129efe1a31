"""Five-stage pipeline that turns raw documents into a packed training sequence layout."""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import stages

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet."""
    return stages.run_stages(spark, STAGES, sf_dir)
