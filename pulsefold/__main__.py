"""CLI entry point for `python -m pulsefold` and `spark-submit`."""

from pulsefold.cli import main

if __name__ == "__main__":
    main()
