"""Entry point for ``spark-submit``, which requires a script rather than a package."""

from sproutline.cli import main

if __name__ == "__main__":
    main()
