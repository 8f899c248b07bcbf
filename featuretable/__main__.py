"""CLI entry point for ``python -m featuretable`` and ``spark-submit``."""

from featuretable.cli import main

main()
