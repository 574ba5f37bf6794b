"""Entry point for ``python -m partpulse`` and ``spark-submit``."""

from partpulse.cli import main

main()
