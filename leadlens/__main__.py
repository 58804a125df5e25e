"""Entry point for `python -m leadlens`."""

from leadlens.cli import main

main()
