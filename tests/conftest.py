import os
import tempfile
import uuid

import pytest

from vitrina.session import build_session, checkpoint_root


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "vitrina-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Keep the checkpoint folder the environment names; only when none is set
    # do the tests take a fresh temporary one.
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-test-"))
    yield session
    session.stop()


def scratch_dir(spark) -> str:
    """A fresh local folder for one test's own files, under the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return f"{root}/tests/{uuid.uuid4().hex}"


def parsed_cards(spark, texts) -> dict[str, dict]:
    """What the card grammar reads in each text."""
    from vitrina.functions.cards import with_card_fields

    rows = spark.createDataFrame([(t, t) for t in set(texts)] or [("", "")], "key string, text string")
    return {r["key"]: {k: v for k, v in r.asDict().items() if k != "key"} for r in with_card_fields(rows, "text", drop_text=True).collect()}
