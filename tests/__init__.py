"""Test suite. OpenBLAS defaults to one thread, as test matrices are tiny and more would only contend with Spark."""

import os

os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
