"""CLI for ``python -m reelmart.llm``. Each public function in ``commands`` is a subcommand."""

import sys
from collections.abc import Sequence

from reelmart.cli import build_parser, run_command
from reelmart.llm import commands
from reelmart.queries import collect_public_functions

OPTION_HELP = {
    "benchmark": "table with item_id and text",
    "candidates": "table with vec_id and an integer array vector",
    "confirmed": "table whose column text holds texts known to be toxic",
    "conversations": "table with conv_id, turn, role and text",
    "devices": "number of devices that share a training step",
    "documents": "table with doc_id and text",
    "end_id": "token id that ends each document",
    "k": "number of candidates to find per query",
    "labels": "table with doc_id and quality, which is 1 or 0",
    "model": "folder of the saved model",
    "output": "new folder to write the result to",
    "prior": "share of the documents that is toxic",
    "queries": "table with vec_id and an integer array vector",
    "similarity": "how similar two texts must be to count as the same, from 0 to 1",
    "tiers": "ascending sizes of the context windows",
    "tokenizer": "byte-level BPE file, by default byte_bpe_50k.json in $TOKENIZER_DIR",
    "weights": "one positive weight per shard",
    "window": "number of consecutive shared words that counts as a hit",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a corpus job and return the exit status: 0 on success, 1 if the job failed."""
    description = "Jobs that prepare text corpora for training."
    parser = build_parser(
        "reelmart.llm", description, collect_public_functions(commands), OPTION_HELP
    )
    return run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
