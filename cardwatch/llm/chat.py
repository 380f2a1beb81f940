"""Chats as one prefix tree of token runs.

Conversations that begin with the same turns share these turns' tokens. The tree is written
depth first; each node knows the position of its first token in its conversations and the
intervals of its ancestors, which are all that its tokens may attend to before their own.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import stored

#: A turn is START, its role, a line feed, its text and END.
START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of this and other chat templates. Inside a text a backslash follows their first sign.
CONTROL = re.compile(r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)")
#: Bytes that name a turn among those that follow the same turns.
STEP = 10


def escape(text: str) -> str:
    """Break up control strings; ``unescape`` restores any text."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _turns(chats: DataFrame) -> DataFrame:
    """(conv_id, depth, path, role, text) per turn; a path names a turn and all before it."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.conv_id, batch.turns):
                path = b""
                for depth, turn in enumerate(turns):
                    role, text = turn["role"], turn["text"]
                    path += hashlib.blake2b(path + f"{len(role)} {role}{text}".encode(), digest_size=STEP).digest()
                    rows.append((conv_id, depth, path, role, text))
            yield pd.DataFrame(rows, columns=["conv_id", "depth", "path", "role", "text"])

    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    grouped = (chats.select(F.col("conv_id").cast("string").alias("conv_id"), F.struct("turn", blank("role"), blank("text")).alias("t"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    return grouped.mapInPandas(work, "conv_id string, depth int, path binary, role string, text string").withColumn(
        "conv_id", F.col("conv_id").cast("long"))


def build_tree(chats: DataFrame, tokenizer_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of conversations (conv_id, turn, role, text), and each conversation's turns in it.

    The tree has a row per distinct beginning of a conversation: ``path``, ``depth``,
    ``token_ids``, ``text_from`` and ``text_to`` (the text's tokens among these),
    ``learned`` (whether the text is an assistant's, so under the loss mask), ``start`` (of its
    tokens in the depth-first order of all), ``position`` (its first position id) and
    ``ancestors``, their intervals [start, end) from the root on. The second table has
    ``conv_id``, ``depth`` and ``path``.

    Null roles and texts are empty; turns with equal numbers stand in the order of role and
    text. The tokenizer must give back any text, as byte-level ones do; it defaults to
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        tokenizer.encode_special_tokens = True
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        end, sent = ids(END), 0
        for batch in batches:
            rows = []
            for path, depth, role, text, part in batch.itertuples(index=False):
                head, body = ids(START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"), ids(escape(text))
                found = head + body + end
                rows.append((path, depth, found, len(head), len(head) + len(body), role == "assistant", part, sent))
                sent += len(found)
            yield pd.DataFrame(rows, columns=["path", "depth", "token_ids", "text_from", "text_to", "learned", "part", "sent"])

    turns = stored(_turns(chats))
    nodes = turns.select("path", "depth", "role", "text").dropDuplicates(["path"]).repartitionByRange("path")
    nodes = stored(nodes.sortWithinPartitions("path").withColumn("part", F.spark_partition_id()).mapInPandas(
        encode, "path binary, depth int, token_ids array<int>, text_from int, text_to int, learned boolean, part int, sent long"))
    size = F.array_size("token_ids")
    totals = sorted(nodes.groupBy("part").agg(F.max(F.col("sent") + size)).collect())
    offsets, total = [], 0
    for part, length in totals:
        offsets.append((part, total))
        total += length
    offsets = nodes.sparkSession.createDataFrame(offsets, "part int, before long")
    nodes = stored(nodes.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("sent"))
                   .drop("part", "before", "sent"))
    above = (nodes.where("depth > 0").select("path", F.explode(F.sequence(F.lit(1), "depth")).alias("level"))
             .select("path", F.expr(f"substring(path, 1, {STEP} * level)").alias("ancestor")))
    spans = nodes.select(F.col("path").alias("ancestor"), F.struct("start", (F.col("start") + size).alias("end")).alias("span"))
    above = above.join(spans, "ancestor").groupBy("path").agg(
        F.sort_array(F.collect_list("span")).alias("ancestors"), F.sum(F.col("span.end") - F.col("span.start")).alias("position"))
    tree = nodes.join(above, "path", "left").withColumns({
        "position": F.coalesce("position", F.lit(0)),
        "ancestors": F.coalesce("ancestors", F.array().cast("array<struct<start:bigint,end:bigint>>"))})
    return tree, turns.select("conv_id", "depth", "path")


def read_back(tree: DataFrame, turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Turns as the tree's tokens give them: ``conv_id``, ``depth``, ``role``, ``text``, ``learned``, ``formatted_chars``."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        text_of = lambda ids: tokenizer.decode(list(ids), skip_special_tokens=False)
        for batch in batches:
            rows = []
            for path, ids, start, end, learned in batch.itertuples(index=False):
                head, body = text_of(ids[:start]), text_of(ids[start:end])
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head[len(START):-1])
                rows.append((path, unescape(role), unescape(body), learned, len(head) + len(body) + len(END)))
            yield pd.DataFrame(rows, columns=["path", "role", "text", "learned", "formatted_chars"])

    texts = tree.select("path", "token_ids", "text_from", "text_to", "learned").mapInPandas(
        decode, "path binary, role string, text string, learned boolean, formatted_chars long")
    return turns.join(texts, "path").drop("path")


def digest(turns: DataFrame) -> DataFrame:
    """A row per conversation with its number of turns, and lengths and hashes of its turns and learned texts."""
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("depth", "role", "text", "learned"))).alias("t"),
        F.count("*").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"))
    whole = F.array_join(F.transform("t", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("t", lambda x: x["learned"]), lambda x: x["text"]), "")
    return ordered.select("conv_id", "n_turns", F.sha2(whole, 256).alias("turns_sha256"),
                          F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                          "formatted_chars")
