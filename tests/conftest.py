import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from millsense.session import build_session, ensure_checkpoint_dir

    session = build_session("local[8]", app_name="millsense-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    own = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ensure_checkpoint_dir(session, own)
    session.conf.set("millsense.registry.dir", f"{own}/registry")
    yield session
