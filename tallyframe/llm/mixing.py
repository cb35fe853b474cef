"""Mixing sources to target weights from fixed-length blocks.

Every source's documents are dealt into chunks; those of a chunk are laid end
to end and cut into blocks of a fixed number of words. The texts move once, to
their chunk, and every later step happens there. A mix is a table of slots: each slot belongs to an output
shard and names a block of one source. The source counts of the shards are a
multinomial draw whose totals per source are held to the targets, and a
source's slots run through pseudorandom permutations of its block numbers, so
no block is taken again before all others were taken once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import one_spaced, read_table, spaces, stored

#: Primes below 2**22; one that does not divide a source's number of blocks steps through all of them.
STEPS = (4194301, 4194287, 4194277, 4194271, 4194247, 4194217, 4194199, 4194191)
#: Documents per chunk of a source's stream, and slots made by one task at a time.
CHUNK_DOCS = 1024
CHUNK_SLOTS = 8192
#: Words of a block and blocks of an output shard.
BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source: ``source``, ``source_no``, ``source_size``, ``weight``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, NULL
    last, take the ``weights`` in turn and share ``share`` times all words; a
    target stops at ``most`` times its source's words and what is left over
    is shared again by weight. With ``level`` the common target per unit of
    weight, a source gets ``min(weight * level, most * size)``; the level is
    the largest that the sources sorted by their own limit allow. The windows
    run over one row per source.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = Window.orderBy("_limit", "source_no")
    before = limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    pool = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(name).cast("long"))
        .withColumn("weight", F.element_at(pool, (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_limit", F.col("_cap") / F.col("weight"))
        .withColumn("_left", F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_heavy", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.col("_heavy")).over(every))
        .withColumn("target", F.least(F.col("_cap"), F.col("weight") * F.col("_level")))
        .select("source", "source_no", "source_size", "weight", "target")
    )


def stream_key(source: Column) -> Column:
    """``source`` as a key that is never NULL, so that rows are grouped and joined by the same one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def packed(docs: DataFrame, chunks: int) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) with ``stream``, ``chunk`` and ``within``, the words before it in its chunk.

    The chunk follows from the hash of the id, so that a source with a large
    share of all documents is packed by many tasks.
    """
    order = Window.partitionBy("stream", "chunk").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = docs.select("*", stream_key(F.col("source")).alias("stream"), F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    return numbered.withColumn("within", F.sum("size").over(before) - F.col("size"))


def chunk_table(sizes: DataFrame, chunks: int, block_words: int) -> DataFrame:
    """Per chunk: ``stream``, ``chunk``, the source's words (``ahead``) and blocks (``first``) before it, and its ``blocks``."""
    before = Window.partitionBy("stream").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    words = sizes.groupBy(stream_key(F.col("source")).alias("stream"), F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk")).agg(F.sum("size").alias("n"))
    return words.withColumn("blocks", F.ceil(F.col("n") / F.lit(block_words))).select(
        "stream",
        "chunk",
        "blocks",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"),
        F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("first"),
    )


def draw_slots(targets: DataFrame, shard_blocks: int, seed: int = 0) -> DataFrame:
    """The mix: ``shard``, ``source``, ``source_no``, ``slot``, ``block``, from targets with the ``blocks`` of each source.

    A source fills as many slots as its target has blocks. Each slot draws its
    shard, which makes the source counts of a shard multinomial while every
    source's total stays on target. Slot ``s`` of a source with ``n`` blocks
    reads place ``s mod n`` of the source's permutation number ``s div n``.
    The rows grow by exploding, which size estimates don't see, so joins with
    the mix must ask for a merge join.
    """
    n = F.col("blocks")
    quota = targets.where("source_size > 0").select(
        "source", "source_no", n.alias("_n"), F.round(F.col("target") * n / F.col("source_size")).cast("long").alias("_slots")
    )
    shards = F.ceil(F.sum("_slots").over(Window.partitionBy(F.lit(1))) / F.lit(shard_blocks))
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_slots") - 1) / F.lit(CHUNK_SLOTS))))
    first = F.col("_part") * F.lit(CHUNK_SLOTS)
    turn = F.floor(F.col("slot") / F.col("_n"))
    steps = F.filter(F.array(*[F.lit(p).cast("long") for p in STEPS]), lambda p: F.col("_n") % p != 0)
    step = F.element_at(steps, (F.pmod(F.xxhash64(F.lit(seed), F.col("source_no"), turn), F.size(steps)) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("source_no"), turn), F.col("_n"))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        quota.withColumn("_shards", shards)
        .where("_slots > 0")
        .select("*", part.alias("_part"))
        .repartition(tasks, "source_no", "_part")
        .select("*", F.explode(F.sequence(first, F.least(first + F.lit(CHUNK_SLOTS), F.col("_slots")) - 1)).alias("slot"))
        .select(
            F.pmod(F.xxhash64(F.lit(seed + 2), "source_no", "slot"), F.col("_shards")).alias("shard"),
            "source",
            "source_no",
            "slot",
            ((F.pmod(F.col("slot"), F.col("_n")) * step + shift) % F.col("_n")).alias("block"),
        )
    )


def build_mix(docs: DataFrame, block_words: int, shard_blocks: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix as :func:`mixed_blocks` returns it, every input row with its ``size`` and ``start``, and the sources' targets."""
    # Words are one space apart here.
    texts = docs.select("doc_id", "source", F.trim(one_spaced(F.col("text"))).alias("text"))
    sized = texts.withColumn("size", F.when(F.col("text") != "", spaces(F.col("text")) + 1).otherwise(0).cast("long"))
    sizes = stored(sized.select("doc_id", "source", "size"), "word-counts")
    chunks = max(1, -(-sizes.count() // CHUNK_DOCS))
    places = stored(chunk_table(sizes, chunks, block_words), "mix-chunks")
    blocks = places.groupBy(F.col("stream").alias("_k")).agg(F.sum("blocks").alias("blocks"))
    targets = stored(source_targets(sizes).join(blocks, stream_key(F.col("source")) == F.col("_k")).drop("_k"), "source-targets")

    # Which chunk a slot's block lies in, and for each chunk all slots that take from it.
    numbers = places.select("stream", "chunk", "ahead", "first", F.explode(F.sequence(F.lit(1).cast("long"), "blocks")).alias("_b")).where("blocks > 0")
    numbers = numbers.select(F.col("stream").alias("_s"), "chunk", "ahead", "first", (F.col("first") + F.col("_b") - 1).alias("_n"))
    slots = draw_slots(targets, shard_blocks).withColumn("_stream", stream_key(F.col("source")))
    asked = (
        slots.hint("merge").join(numbers, (F.col("_stream") == F.col("_s")) & (F.col("block") == F.col("_n")))
        .groupBy(F.col("_s").alias("_stream"), F.col("chunk").alias("_chunk"))
        .agg(
            F.first("source").alias("source"), F.first("ahead").alias("ahead"), F.first("first").alias("first"),
            F.collect_list(F.struct("shard", "slot", "block")).alias("_slots"),
        )
    )
    end = F.col("within") + F.col("size")
    spans = F.sequence(F.floor(F.col("within") / block_words), F.floor((end - 1) / block_words))

    def piece(words, block):
        first = F.greatest(F.col("within"), block * block_words)
        length = F.least(end, (block + 1) * block_words) - first
        return F.struct(
            block.alias("block"),
            length.alias("words"),
            F.array_join(F.slice(words, (first - F.col("within") + 1).cast("int"), length.cast("int")), " ").alias("text"),
        )

    # The outer transform has one element, the document's words, so that they are split once.
    pieces = F.transform(F.array(F.split("text", " ")), lambda words: F.transform(spans, lambda block: piece(words, block)))
    blocks = (
        packed(sized.where(F.col("text") != ""), chunks)
        .select("doc_id", "stream", "chunk", "within", F.explode(pieces[0]).alias("_p"))
        .groupBy("stream", "chunk", F.col("_p.block").alias("_block"))
        .agg(F.array_sort(F.collect_list(F.struct("within", "doc_id", F.col("_p.words").alias("words"), F.col("_p.text").alias("text")))).alias("_pieces"))
    )
    taken = F.filter("_slots", lambda s: s["block"] == F.col("first") + F.col("_block"))
    mix = (
        blocks.join(asked.hint("merge"), (F.col("stream") == F.col("_stream")) & (F.col("chunk") == F.col("_chunk")))
        .select("source", "ahead", "_pieces", F.explode(taken).alias("_t"))
        .select(
            "_t.shard",
            "source",
            "_t.slot",
            "_t.block",
            F.col("_pieces.doc_id").alias("doc_ids"),
            F.transform("_pieces.within", lambda w: w + F.col("ahead")).alias("doc_starts"),
            F.col("_pieces.words").alias("doc_words"),
            F.array_join("_pieces.text", " ").alias("text"),
        )
    )
    ahead = places.select(F.col("stream").alias("_s"), F.col("chunk").alias("_c"), "ahead")
    rows = packed(sizes, chunks).join(ahead, (F.col("stream") == F.col("_s")) & (F.col("chunk") == F.col("_c")))
    return mix, rows.select("doc_id", "source", "size", "stream", (F.col("within") + F.col("ahead")).alias("start")), targets


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix itself, one row per slot: ``shard``, ``source``, ``slot``, ``block``, ``doc_ids``, ``doc_starts``, ``doc_words``, ``text``.

    ``text`` is the block's words joined by one space; ``doc_ids`` lists the
    documents it was cut from, in order, ``doc_starts`` where each of them
    starts in its source's stream and ``doc_words`` how many of its words the
    block holds. The last block of each chunk may be short. ``docs`` has
    ``doc_id``, ``text`` and ``source``; documents without words are in no
    block.
    """
    return build_mix(docs, block_words, shard_blocks)[0]


def taken_words(
    docs: DataFrame,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Builds the mix of :func:`mixed_blocks` and counts the words it took from each document, repeats included.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    (the source's) and ``taken``, one row per input row. Documents without
    words are returned with ``taken`` 0. Because a source's blocks are taken
    in whole rounds, no document gives more than twice its words. Rows are
    told apart by where they start in their source's stream, since ids may
    repeat or be missing.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    mix, rows, targets = build_mix(docs, block_words, shard_blocks)
    taken = (
        stored(mix, "source-mix")
        .select(stream_key(F.col("source")).alias("_k"), F.explode(F.arrays_zip("doc_starts", "doc_words")).alias("_d"))
        .groupBy("_k", F.col("_d.doc_starts").alias("_at"))
        .agg(F.sum("_d.doc_words").alias("_taken"))
    )
    about = targets.select(F.col("source").alias("_s"), "source_size", "target")
    full = F.col("size") > 0  # a row without words starts where the next one does
    return (
        rows.join(taken, full & (F.col("stream") == F.col("_k")) & (F.col("start") == F.col("_at")), "left")
        .join(about, F.col("source").eqNullSafe(F.col("_s")))
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"))
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the words of each document enter a mix of all sources."""
    return taken_words(read_table(spark, tables_dir, "documents"))
