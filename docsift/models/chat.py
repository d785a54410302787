"""Chat-model inference over a prompt table.

``infer_replies`` sends each row's messages to a chat client and records the
reply text or the client's error. One client is built per task by a
factory, so keys and connections never enter the plan and are reused across
a task's rows; the number of partitions bounds the concurrent calls. Write
the replies to a table once and derive everything from it: calls are paid
for and not deterministic, and every action would repeat them.

With a ``store``, a shared folder, each reply is kept as soon as it arrives, under a
digest of the model's name and the messages. A task that is run again, and any later
job with the same prompts, takes it from there and pays for no call twice. Failed
calls are not kept.

``KeywordChatModel`` is an offline stand-in client: it scores each category
listed in the system message by how often its name and description words
occur in the user message and answers in the verdict JSON format. It lets a
whole job run without a hosted model; it is not the hosted model.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.sources.folders import open_path

REPLY_SCHEMA = "key long, reply string, error string, model string"

_CATEGORY_LINE = re.compile(r"^(\d+)\. ([^:]+): (.*)$", re.M)
_WORD = re.compile(r"[^\W\d_]+")


class KeywordChatModel:
    """Deterministic offline client with a ``complete(messages) -> str`` method."""

    name = "offline-keyword"

    def complete(self, messages: list[dict]) -> str:
        system = next(m["content"] for m in messages if m["role"] == "system")
        user = next(m["content"] for m in messages if m["role"] == "user")
        counts: dict[str, int] = {}
        for w in _WORD.findall(user.lower()):
            counts[w] = counts.get(w, 0) + 1
        best, best_score, total = None, 0, 0
        for cid, name, desc in _CATEGORY_LINE.findall(system):
            words = set(_WORD.findall(f"{name} {desc}".lower().replace("_", " ")))
            score = sum(counts.get(w, 0) for w in words)
            total += score
            if score > best_score:
                best, best_score = int(cid), score
        if best is None:
            ids = [int(c) for c, _, _ in _CATEGORY_LINE.findall(system)]
            best = max(ids) if ids else 0
            return json.dumps({"category_id": best, "confidence": 0.0,
                               "explanation": "No category words found"})
        return json.dumps({"category_id": best, "confidence": round(best_score / total, 3),
                           "explanation": f"{best_score} category words found"})


class ReplyStore:
    """Replies in a shared folder, one small file for each call."""

    def __init__(self, folder: str):
        self.system, self.folder = open_path(folder.rstrip("/"))

    def _path(self, model: str, messages: list[dict]) -> str:
        digest = sha256(json.dumps([model, messages]).encode()).hexdigest()
        return f"{self.folder}/{digest[:3]}/{digest}"

    def get(self, model: str, messages: list[dict]) -> str | None:
        path = self._path(model, messages)
        if not self.system.get_file_info(path).is_file:
            return None
        with self.system.open_input_stream(path) as stream:
            return stream.read().decode()

    def put(self, model: str, messages: list[dict], reply: str) -> None:
        path = self._path(model, messages)
        self.system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        part = f"{path}.part-{uuid.uuid4().hex}"
        with self.system.open_output_stream(part) as out:
            out.write(reply.encode())
        self.system.move(part, path)


def _call_with(client_factory: Callable[[], object], store: str | None = None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        model = getattr(client, "name", type(client).__name__)
        kept = ReplyStore(store) if store else None
        for batch in batches:
            rows = []
            for key, messages in zip(batch["key"], batch["messages"]):
                msgs = [{"role": m["role"], "content": m["content"]} for m in messages]
                if kept and (known := kept.get(model, msgs)) is not None:
                    rows.append((key, known, None, model))
                    continue
                try:
                    reply = client.complete(msgs)
                except Exception as exc:  # a failed call is recorded, not raised
                    rows.append((key, None, f"{type(exc).__name__}: {exc}", model))
                    continue
                if kept and reply is not None:
                    kept.put(model, msgs, reply)
                rows.append((key, reply, None, model))
            yield pd.DataFrame(rows, columns=["key", "reply", "error", "model"])
    return run


def infer_replies(prompts: DataFrame, client_factory: Callable[[], object] = KeywordChatModel,
                  key: str = "doc_id", partitions: int | None = None, store: str | None = None) -> DataFrame:
    """(key, reply, error, model) for every prompt row.

    ``partitions`` caps the number of tasks calling the model at once. ``store`` is
    a shared folder of replies that are not asked for again.
    """
    rows = prompts.select(F.col(key).cast("long").alias("key"), "messages")
    if partitions:
        rows = rows.repartition(partitions)
    replies = rows.mapInPandas(_call_with(client_factory, store), REPLY_SCHEMA)
    return replies.withColumnRenamed("key", key)
