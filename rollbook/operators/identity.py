"""Identity clusters: students linked by a shared sync identifier or mobile number.

Students and the identifiers they carry form a graph; a cluster is one of its
connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import digits_only
from rollbook.operators.components import connected_components


def identifier_edges(students: DataFrame) -> DataFrame:
    """(sbrn, ident) for every usable identifier of a student."""
    sid = F.lower(F.trim("sync_id"))
    mob = digits_only("mobile_no")
    a = students.where(sid.isNotNull() & (sid != "")).select("sbrn", F.concat(F.lit("s:"), sid).alias("ident"))
    b = students.where(mob.isNotNull() & (mob != "")).select("sbrn", F.concat(F.lit("m:"), mob).alias("ident"))
    return a.unionByName(b).distinct()


def identity_clusters(students: DataFrame) -> DataFrame:
    """(sbrn, cluster_id, size) for students in components of two or more.

    cluster_id is the component's smallest roll number in binary order.
    """
    # An identifier stands for its smallest roll number, so links join students only.
    edges = identifier_edges(students)
    first = edges.groupBy("ident").agg(F.min("sbrn").alias("first"))
    label = connected_components(edges.join(first, "ident").select("sbrn", "first"))
    sizes = label.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return label.join(sizes, "root").select(F.col("node").alias("sbrn"), F.col("root").alias("cluster_id"), "size")
