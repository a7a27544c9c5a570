"""Tests for memory reuse across training passes in a newly started Python worker."""

import subprocess
import sys
from pathlib import Path

PASSES_SCRIPT = """
import resource
import numpy as np
from lagwise.models import passes

random, count = np.random.default_rng(0), 500_000
codes = np.asfortranarray(random.integers(0, 256, (count + 3, 6), np.uint8))
batch = codes, random.random(count), 1.0, np.zeros(count, bool), 256
question = [((), np.array([0.5]))], (1.0, 1.0, False), [], [0]
for _ in range(4):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    list(passes._answer({0: question}, 0, 1, 0, [(0, batch)] * 3))
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


def test_later_passes_cause_few_page_faults():
    faults = subprocess.check_output(
        [sys.executable, "-c", PASSES_SCRIPT],
        cwd=Path(__file__).parents[1],
        timeout=120,
    )
    assert int(faults) < 1_000
