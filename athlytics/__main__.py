"""CLI entry point. Run it with `python -m athlytics` or pass it to spark-submit as the application file."""

from athlytics.cli import main

if __name__ == "__main__":
    main()
