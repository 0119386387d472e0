"""The stored history of all dated marts: each day as its nightly run gives it, whatever stopped the job."""

import datetime as dt
import os
import signal
import subprocess
import sys
import time

import pytest

from shelfmart import queries
from shelfmart.jobs.fs import Lease, exists


def test_a_killed_writer_frees_its_lease_and_a_living_one_keeps_it(spark, scratch):
    path = scratch + "/leases/mart.json"
    code = ("import sys, time; from shelfmart.session import build_session; from shelfmart.jobs.fs import Lease\n"
            "spark = build_session('local[1]')\n"
            "with Lease(spark, sys.argv[1], ttl_s=2): print('held', flush=True); time.sleep(300)")
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    other = subprocess.Popen([sys.executable, "-c", code, path], stdout=subprocess.PIPE, env=env, start_new_session=True)
    try:
        assert other.stdout.readline() == b"held\n"
        with pytest.raises(RuntimeError), Lease(spark, path, ttl_s=2):
            pass
    finally:
        os.killpg(other.pid, signal.SIGKILL)
        other.wait()
    start = time.time()
    with Lease(spark, path, ttl_s=2):
        assert time.time() - start < 10
    assert not exists(spark, path)
