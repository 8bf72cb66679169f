"""Entry point for ``python -m incident_lake``."""

from incident_lake.cli import main

if __name__ == "__main__":
    main()
