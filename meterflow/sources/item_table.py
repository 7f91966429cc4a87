"""The stored item table: one row per item ID, split into buckets by a hash of the ID.

A load writes its own items into a folder of its own, so its cost follows what
it changes and not the size of the table:

    {warehouse}/items/current/buckets={count}/load={number}_{name}/bucket={n}/

The newest row of an ID counts. To keep the parts of a bucket few, a load that
finds three parts of one size there writes them again, merged with its own
items, as one part of the next size. So each row is written again only as
often as the number of loads has grown fourfold.

Spark marks the folder as complete once every file is in place. Readers only
look at complete loads. Until the mark exists, and after a load that broke off,
they see the table as it was before; the next attempt writes the same folder
again. Merged parts stay readable for jobs that are still using them, and are
left to the retention rules of the warehouse.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType

from meterflow.session import bounded_broadcast
from meterflow.sources.lake import Lake

ITEM_TABLE = ("items", "current")
ITEM_SCHEMA = StructType(
    [
        StructField("item_id", StringType()),
        StructField("attributes", MapType(StringType(), StringType())),
        StructField("doc_id", LongType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
STORED_SCHEMA = StructType(
    ITEM_SCHEMA.fields + [StructField("written_by", StringType()), StructField("change", StringType())]
)
PARTITIONS = [StructField("load", StringType()), StructField("bucket", IntegerType())]
COMPLETE = "_SUCCESS"
# Parts of one size that become one part of the next size.
FAN_IN = 4


def same_attributes(left: str, right: str) -> Column:
    """Whether two attribute maps hold the same names and values, in any order."""
    return F.array_sort(F.map_entries(left)) == F.array_sort(F.map_entries(right))


def change_from(old: str) -> Column:
    """What a write does to its item, with the item held before it in the struct column ``old``."""
    same = same_attributes(f"{old}.attributes", "attributes")
    return F.when(F.col(old).isNull(), "inserted").when(same, "unchanged").otherwise("replaced")


def with_repeat_changes(writes: DataFrame) -> DataFrame:
    """Add ``change`` to the writes of several loads, each compared with the one before it of the same ID.

    Loads apply in the order of their names in ``load`` and write an ID once at
    most. An ID's first write has no ``change``: that depends on the table.
    """
    last = F.lag(F.struct("attributes")).over(Window.partitionBy("item_id").orderBy("load"))
    compared = writes.withColumn("_old", last)
    return compared.withColumn("change", F.when(F.col("_old").isNotNull(), change_from("_old"))).drop("_old")


def newest(rows: DataFrame, *columns: str) -> DataFrame:
    """Of each ID, the named columns of the row that the last load wrote."""
    last = rows.groupBy("item_id").agg(F.max_by(F.struct(*columns), "load").alias("_r"))
    return last.select("item_id", *[F.col("_r")[c].alias(c) for c in columns])


class ItemTable:
    """Items by ID under one warehouse folder; one writer at a time.

    ``buckets`` applies to a new table and should leave about a gigabyte in
    each bucket. An existing table keeps the count it was created with.
    """

    def __init__(self, lake: Lake, buckets: int = 16):
        self.spark = lake.spark
        root = lake.path(ITEM_TABLE)
        made = [name.split("=")[1] for name in lake.folder_names(root) if name.startswith("buckets=")]
        self.buckets = int(made[0]) if made else buckets
        self.path = f"{root}/buckets={self.buckets}"
        self.loads: list[str] = []
        # of each bucket, oldest first: how many loads a part covers, and the number of the load that wrote it
        self._parts: dict[int, list[tuple[int, int]]] = {}
        for folder in sorted(lake.folder_names(self.path)):
            inside = lake.folder_names(f"{self.path}/{folder}")
            if COMPLETE in inside:
                self._completed(folder.split("_", 1)[1], [int(n.split("=")[1]) for n in inside if n.startswith("bucket=")])

    def _due(self, bucket: int) -> tuple[int, int]:
        """How many of a bucket's newest parts its next load merges, and how many loads the result covers."""
        sizes = [size for size, _ in reversed(self._parts.get(bucket, []))]
        count, size = 0, 1
        while sizes[count : count + FAN_IN - 1] == [size] * (FAN_IN - 1):
            count, size = count + FAN_IN - 1, size * FAN_IN
        return count, size

    def _completed(self, name: str, buckets: list[int]) -> None:
        for bucket in buckets:
            count, size = self._due(bucket)
            parts = self._parts.setdefault(bucket, [])
            parts[len(parts) - count :] = [(size, len(self.loads))]
        self.loads.append(name)

    def bucket_of(self, item_id: str) -> Column:
        return F.pmod(F.xxhash64(item_id), F.lit(self.buckets)).cast("int")

    def _folder(self, number: int, name: str) -> str:
        return f"{self.path}/load={number:08d}_{name}"

    def _stored(self, parts: dict[int, list[tuple[int, int]]]) -> DataFrame:
        """The rows of some parts of each bucket, with the load that wrote them."""
        buckets: dict[int, list[int]] = {}
        for bucket, some in parts.items():
            for _, number in some:
                buckets.setdefault(number, []).append(bucket)
        columns = [*ITEM_SCHEMA.fields, PARTITIONS[0]]
        if not buckets:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in columns])
        reader = self.spark.read.schema(StructType(STORED_SCHEMA.fields + PARTITIONS)).option("basePath", self.path)
        wanted = [F.col("load").startswith(f"{n:08d}_") & F.col("bucket").isin(b) for n, b in buckets.items()]
        rows = reader.parquet(*[self._folder(n, self.loads[n]) for n in sorted(buckets)]).where(reduce(or_, wanted))
        return rows.select(*[f.name for f in columns])

    def read(self) -> DataFrame:
        """Every item as of the last complete load."""
        return newest(self._stored(self._parts), "attributes", "doc_id", "loaded_at")

    def parts(self) -> dict[int, list[tuple[int, int]]]:
        """The parts that make up the table now, as ``apply`` takes them."""
        return {bucket: list(parts) for bucket, parts in self._parts.items()}

    def apply(
        self,
        writes: DataFrame,
        name: str,
        touched: dict[int, int] | list[int] | None = None,
        before: dict[int, list[tuple[int, int]]] | None = None,
    ) -> None:
        """Replace whole items by ID with ``writes`` (at most one row per ID) as load ``name``.

        ``touched`` gives the buckets that ``writes`` falls into, with its rows
        in each, if the caller knows them. A load that is already complete isn't
        applied again.

        Writes are compared with the stored items to tell what they change. Those
        that come with a ``change`` keep it. For the others, ``before`` can name
        older parts of the table that hold all their items.
        """
        if name in self.loads:
            return
        if not isinstance(touched, dict):
            touched = {r[0]: r[1] for r in writes.groupBy(self.bucket_of("item_id")).count().collect()}
        number = len(self.loads)
        known = F.col("change") if "change" in writes.columns else F.lit(None).cast("string").alias("change")
        rows = writes.select(*ITEM_SCHEMA.fieldNames(), F.lit(name).alias("written_by"), known)
        before = self._parts if before is None else before
        held = {b: before[b] for b in touched if b in before}
        if held:
            # only items that this load writes again have to move for the comparison
            ids = bounded_broadcast(rows.where("change IS NULL").select("item_id"), sum(touched.values()))
            old = newest(self._stored(held).join(ids, "item_id", "left_semi"), "attributes")
            rows = rows.join(old.select("item_id", F.struct("attributes").alias("_old")), "item_id", "left")
            rows = rows.withColumn("change", F.coalesce("change", change_from("_old"))).drop("_old")
        else:
            rows = rows.fillna("inserted", ["change"])
        merged = {b: self._parts[b][-count:] for b in touched if (count := self._due(b)[0])}
        if merged:
            this = rows.withColumn("load", F.lit(f"{number:08d}_{name}"))
            rows = newest(this.unionByName(self._stored(merged), allowMissingColumns=True), *STORED_SCHEMA.fieldNames()[1:])
        (
            rows.withColumn("bucket", self.bucket_of("item_id"))
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy("bucket")
            .parquet(self._folder(number, name))
        )
        self._completed(name, list(touched))

    def changes(self, names: list[str]) -> DataFrame:
        """Items that each of the named loads inserted, replaced or wrote unchanged."""
        folders = [self._folder(i, n) for i, n in enumerate(self.loads) if n in set(names)]
        reader = self.spark.read.schema(STORED_SCHEMA).option("recursiveFileLookup", "true")
        return (
            reader.parquet(*folders)
            .where(F.col("written_by").isNotNull())
            .groupBy(F.col("written_by").alias("load"))
            .agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "replaced", "unchanged")])
        )
