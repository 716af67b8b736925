"""Run a corpus job: ``python -m seaquilt.llm JOB DATA_DIR [NAME=VALUE ...]``."""

import importlib

from seaquilt.__main__ import main

if __name__ == "__main__":
    importlib.import_module("seaquilt.llm.queries")
    main()
