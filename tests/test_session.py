"""Session defaults and the shared folders jobs write to."""

from __future__ import annotations

from starmart.session import DEFAULT_CONF, build_session, checkpoint_root, new_run_id


def test_build_session_applies_the_runtime_defaults(spark):
    # The shared test session is reused: note its settings and put them back afterwards.
    keys = list(DEFAULT_CONF) + ["spark.sql.shuffle.partitions"]
    before = {key: spark.conf.get(key, None) for key in keys}
    try:
        session = build_session("starmart-tests", shuffle_partitions=8)
        assert session.conf.get("spark.sql.session.timeZone") == "UTC"
        assert session.conf.get("spark.sql.shuffle.partitions") == "8"
        assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            elif spark.conf.isModifiable(key):
                spark.conf.set(key, value)


def test_checkpoint_root_reads_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root and root == (spark.conf.get("spark.checkpoint.dir", None)
                             or spark.sparkContext.getCheckpointDir())


def test_run_ids_are_unique():
    assert len({new_run_id() for _ in range(1000)}) == 1000
