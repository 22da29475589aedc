"""Where jobs may write, by what a session sets."""

from types import SimpleNamespace

import pytest

from beatline.session import shared_root


def session(master, checkpoints=None, **settings):
    settings = {"spark.sql.warehouse.dir": "/warehouse", **settings}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=context)


def test_order_of_settings():
    assert shared_root(session("yarn", "/context", **{"spark.checkpoint.dir": "/shared/"})) == "/shared"
    assert shared_root(session("yarn", "/context")) == "/context"
    assert shared_root(session("local[4]")) == "/warehouse"


def test_clusters_must_name_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("spark://host:7077"))
