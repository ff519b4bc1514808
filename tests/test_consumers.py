import math

from pyspark.sql import functions as F

from conftest import sf_dir
from tenderlake.operators import gold
from tenderlake.session import new_run_folder
from tenderlake.sources.tables import read_table
from tenderlake.streaming import consumers


def test_consumer_groups_are_independent_and_resume(spark):
    d = sf_dir("odd")
    root = new_run_folder(spark, "groups")
    topic = f"{root}/topic"
    msgs = read_table(spark, d, "notice_messages")
    msgs.where("msg_offset % 2 = 0").write.parquet(f"{topic}/part=a")
    out_a, out_b = f"{root}/a-out", f"{root}/b-out"
    assert consumers.drain(spark, topic, f"{root}/group-a", consumers.copy_to(out_a)) == 1
    assert consumers.drain(spark, topic, f"{root}/group-a", consumers.copy_to(out_a)) == 0
    msgs.where("msg_offset % 2 = 1").write.parquet(f"{topic}/part=b")
    assert consumers.drain(spark, topic, f"{root}/group-a", consumers.copy_to(out_a)) == 1
    assert consumers.drain(spark, topic, f"{root}/group-b", consumers.copy_to(out_b)) == 1
    a = spark.read.parquet(out_a)
    b = spark.read.parquet(out_b)
    assert a.count() == msgs.count() == b.count()
    assert a.select("msg_offset").distinct().count() == msgs.count()


def test_messages_after_position(spark):
    msgs = read_table(spark, sf_dir("odd"), "notice_messages")
    p = msgs.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY msg_offset)")).first()[0]
    assert consumers.messages_after(msgs, p).count() == msgs.where(F.col("msg_offset") > p).count()
    assert consumers.messages_after(msgs, None).count() == msgs.count()


def _within(est, exact):
    return abs(est - exact) <= math.ceil(0.05 * exact)


def test_drain_from_a_committed_position(spark):
    d = sf_dir("odd")
    msgs = read_table(spark, d, "notice_messages")
    top = msgs.agg(F.max("msg_offset")).first()[0]
    p = msgs.agg(F.min("msg_offset")).first()[0] + 10
    got = consumers.incremental_drain(spark, d, "from-p", position=p)
    assert got.count() == msgs.where(F.col("msg_offset") > p).count()
    assert consumers.incremental_drain(spark, d, "past-end", position=top).count() == 0
