"""Command-line interface for training data jobs: run a corpus operator on a data directory."""

import argparse
from collections.abc import Sequence

from stocksieve import cli
from stocksieve.llm import jobs

COMMANDS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.exact_copies,
    jobs.near_copy_groups,
    jobs.common_line_removal,
    jobs.source_schedule,
    jobs.token_round_trip,
    jobs.training_sequences,
    jobs.document_shards,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand given in ``argv``."""
    cli.run(
        argparse.ArgumentParser(prog="stocksieve.llm", description=__doc__),
        COMMANDS,
        argv,
    )


if __name__ == "__main__":
    main()
