"""Run a corpus query from the command line: ``python -m partpulse.llm --help``."""

from partpulse.cli import main
from partpulse.commands import index_by_name
from partpulse.llm import queries

COMMANDS = index_by_name(
    queries.document_languages,
    queries.document_quality,
    queries.personal_data_findings,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.document_fingerprints,
    queries.benchmark_leaks,
    queries.word_piece_counts,
    queries.dropout_encodings,
    queries.shard_manifest,
)

if __name__ == "__main__":
    main(commands=COMMANDS)
