"""CLI entry point for the corpus jobs: ``python -m millrace.llm corpus JOB --option value``."""

from millrace.cli import main
from millrace.llm import commands

if __name__ == "__main__":
    main(modules={"corpus": commands})
