"""CLI entry point for `python -m airshed` and `spark-submit`."""

from airshed.cli import main

if __name__ == "__main__":
    main()
