"""Command-line entry point."""

from __future__ import annotations

from wavetally.cli import main

main()
