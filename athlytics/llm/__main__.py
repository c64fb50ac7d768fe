"""CLI entry point for the text corpus jobs."""

from athlytics.cli import main
from athlytics.llm import commands

if __name__ == "__main__":
    main(jobs=commands)
