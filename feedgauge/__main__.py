"""Entry point for running a job by name with ``python -m feedgauge`` or ``spark-submit``."""

from feedgauge.cli import main

main()
