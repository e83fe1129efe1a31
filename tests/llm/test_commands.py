"""End-to-end test of every corpus CLI job on the smallest sample."""

import shlex

from millrace import cli
from millrace.llm import commands
from millrace.llm.encoding import tokenizer_path

SOURCE_ARGS = "--source {data}/documents.parquet"
TOKENIZER_ARGS = "--tokenizer {tokenizer} --end-id 2"

# Each job writes its output to {out}; downstream jobs read it from {done}/JOB.
COMMANDS = [
    "train-languages --model {out} " + SOURCE_ARGS,
    "languages --model {done}/train-languages --output {out} " + SOURCE_ARGS,
    "train-quality --labels {data}/labels.parquet --model {out} " + SOURCE_ARGS,
    "score-quality --model {done}/train-quality --output {out} " + SOURCE_ARGS,
    "dedup-lines --output {out} " + SOURCE_ARGS,
    "dedup-documents --threshold 0.9 --output {out} " + SOURCE_ARGS,
    "dedup-embeddings --source {data}/embeddings.parquet --output {out}",
    "contamination --benchmark {data}/benchmark.parquet --output {out} " + SOURCE_ARGS,
    "token-counts --tokenizer {tokenizer} --output {out} " + SOURCE_ARGS,
    "shard --shards 3 --output {out} " + SOURCE_ARGS,
    f"pack --pad-id 0 --length 512 --output {{out}} {SOURCE_ARGS} {TOKENIZER_ARGS}",
    f"store-tokens --output {{out}} {SOURCE_ARGS} {TOKENIZER_ARGS}",
    "find-token --store {done}/store-tokens --token-id 2 --output {out}",
]


def test_every_job_writes_output(spark, smallest_dir, tmp_path):
    job_names = [command.split()[0] for command in COMMANDS]
    assert job_names == [job.__name__.replace("_", "-") for job in commands.JOBS]
    inputs = {"data": smallest_dir, "tokenizer": tokenizer_path("word_bpe_49k.json")}
    for name, command in zip(job_names, COMMANDS):
        output_path = tmp_path / name
        command_line = command.format(**inputs, done=tmp_path, out=output_path)
        cli.main(["corpus", *shlex.split(command_line)], spark, {"corpus": commands})
        assert output_path.is_file() or any(output_path.rglob("part-*.parquet")), name
