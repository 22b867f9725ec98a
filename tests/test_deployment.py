import subprocess
import sys

import pytest
from pyspark import cloudpickle

from wreckoner.operators.components import _label_local_components
from wreckoner.streaming.arrivals import _deduplicate_within_batches

LOAD_WITHOUT_THE_PACKAGE = """
import pickle, sys
sys.modules["wreckoner"] = None
pickle.load(sys.stdin.buffer)
"""


@pytest.mark.parametrize(
    "task_function", [_label_local_components, _deduplicate_within_batches]
)
def test_task_functions_unpickle_without_package_installed(task_function):
    command = [sys.executable, "-c", LOAD_WITHOUT_THE_PACKAGE]
    subprocess.run(
        command, input=cloudpickle.dumps(task_function), check=True, timeout=120
    )
