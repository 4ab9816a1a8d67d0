"""An encryption key leaves no trace in Spark's event log."""

import base64
import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from tidewater.operators import crypto
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.rolling.enabled", "false").config("spark.eventLog.dir", "file://" + sys.argv[1]).getOrCreate())
key = bytes.fromhex(sys.stdin.read())
df = spark.createDataFrame([("a@example.test",)], "email string")  # a made-up address
back = crypto.decrypt_column(crypto.encrypt_column(df, "email", key, "c"), "c", key, "p")
assert back.first().p == "a@example.test"
spark.stop()
"""


def test_event_log_never_holds_the_key():
    folder, key = tempfile.mkdtemp(prefix="run-"), os.urandom(32)
    subprocess.run([sys.executable, "-c", SCRIPT, folder], input=key.hex(), text=True, check=True, timeout=180)
    log = "".join(open(os.path.join(folder, f), errors="replace").read() for f in os.listdir(folder))
    assert "SQLExecutionStart" in log
    assert key.hex() not in log.lower() and base64.b64encode(key).decode() not in log
