"""Every corpus job over whole tables, against a plain version of what it should return."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from rallylytics.llm import jobs

BLANK = "\x20\x09-\x0D"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(folder, name):
    frame = pd.read_parquet(f"{folder}/{name}.parquet")
    return frame.astype(object).where(frame.notna(), None)


def rows(frame):
    return sorted(map(repr, frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)))


def roots(links, nodes):
    up = {n: n for n in nodes}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {n: root(n) for n in nodes}


def test_repeated_lines(spark, folder):
    docs = table(folder, "documents")
    key = lambda line: re.sub(f"^[{BLANK}]+|[{BLANK}]+$", "", line).translate(UPPER)
    holders = defaultdict(set)
    for doc, text in zip(docs.doc_id, docs.text):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = []
    for doc, text in zip(docs.doc_id, docs.text):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = jobs.documents_without_repeated_lines(spark, folder).toPandas()
    assert rows(found) == rows(pd.DataFrame(expected))
    assert found.n_dropped.sum() > 0


def test_benchmark_passages(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate(UPPER))
    windows = defaultdict(set)
    for item, text in table(folder, "benchmark").itertuples(index=False, name=None):
        words = split(text)
        for i in range(max(1, len(words) - 9) if words and item is not None else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    expected = []
    docs = table(folder, "documents")
    for doc, text in zip(docs.doc_id, docs.text):
        words, hit, items = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((doc, len(words), len(hit), len(items), digest, bool(hit)))
    found = jobs.benchmark_passages(spark, folder).toPandas()
    assert rows(found) == rows(pd.DataFrame(expected))
    assert found.contaminated.any() and not found.contaminated.all()


def test_similar_documents(spark, folder):
    docs, sets = table(folder, "documents"), defaultdict(list)
    for doc, text in zip(docs.doc_id, docs.text):
        words = re.findall(f"[^{BLANK}]+", (text or "").translate(UPPER))
        if words:
            sets[doc].append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))})
    flat = [(doc, s) for doc, own in sets.items() for s in own]
    holders, links = defaultdict(list), []
    for i, (_, s) in enumerate(flat):
        for shingle in s:
            holders[shingle].append(i)
    shared = defaultdict(int)
    for own in holders.values():
        for i in own:
            for j in own:
                shared[i, j] += i < j
    for (i, j), n in shared.items():
        if i < j and 100 * n >= 90 * (len(flat[i][1]) + len(flat[j][1]) - n):
            links.append((flat[i][0], flat[j][0]))
    label = roots(links, [d for d in docs.doc_id if d is not None])
    found = jobs.similar_documents(spark, folder).toPandas()
    assert len(found) == len(docs)
    for doc, n, component in found.itertuples(index=False, name=None):
        assert n == max((len(s) for s in sets.get(doc, [])), default=0)
        assert component == label[doc]
    assert (found.component_id != found.doc_id).any()


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer

    tokenizer, docs = Tokenizer.from_file(jobs.tokenizer_path()), table(folder, "documents")
    expected = []
    for doc, text in zip(docs.doc_id, docs.text):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found = jobs.packed_sequences(spark, folder).toPandas()
    assert rows(found.iloc[:, :5]) == rows(pd.DataFrame(expected))
    found = found.sort_values(["sequence_id", "offset"])
    ends = found.groupby("sequence_id").length.cumsum()
    assert (found.offset == ends - found.length).all() and ends.max() <= 1024
    lengths, bins = sorted(found.length, reverse=True), []
    for length in lengths:  # first fit, longest first
        at = next((i for i, room in enumerate(bins) if room >= length), None)
        if at is None:
            bins.append(1024 - length)
        else:
            bins[at] -= length
    assert found.sequence_id.nunique() <= len(bins)


def test_similar_embeddings(spark, folder):
    vectors = table(folder, "embeddings").drop_duplicates("vec_id")
    sound = [(i, np.array(v, float)) for i, v in zip(vectors.vec_id, vectors.embedding)
             if v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    ids = [i for i, _ in sound]
    x = np.stack([v / np.linalg.norm(v) for _, v in sound])
    near = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    label = roots([(ids[i], ids[j]) for i, j in zip(*np.nonzero(near))], list(vectors.vec_id))
    links = dict(zip(ids, near.sum(1)))
    found = jobs.similar_embeddings(spark, folder).toPandas()
    assert len(found) == len(table(folder, "embeddings"))
    for vec, n, component, kept in found.itertuples(index=False, name=None):
        assert (n, component, kept) == (links.get(vec, 0), label[vec], label[vec] == vec)


def test_archived_pages(spark, folder):
    pages = table(folder, "pages")
    payloads = [(h or "").encode() for h in pages.html]
    first = {}
    for page, payload in zip(pages.page_id, payloads):
        first[payload] = min(page, first.get(payload, page))
    expected = []
    for page, payload in zip(pages.page_id, payloads):
        revisit = len(payload) >= 100 and first[payload] != page
        expected.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                         first[payload] if revisit else None))
    assert sorted(map(repr, map(tuple, jobs.archived_pages(spark, folder).collect()))) == sorted(map(repr, expected))


def test_sharded_documents(spark, folder):
    docs = table(folder, "documents")
    found = jobs.sharded_documents(spark, folder).toPandas()
    expected = [(d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in zip(docs.doc_id, docs.text)]
    assert rows(found[["doc_id", "size", "text_crc32"]]) == rows(pd.DataFrame(expected))
    sizes = found.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_document_languages(spark, folder):
    docs = table(folder, "documents")
    found = jobs.document_languages(spark, folder).toPandas()
    assert len(found) == len(docs) and found.score.between(0, 1).all()
    assert (found.held_out == [zlib.crc32(str(d).encode()) % 3 == 1 for d in found.doc_id]).all()
    lettered = {d for d, t in zip(docs.doc_id, docs.text) if t and any(map(str.isalpha, t))}
    known = found.merge(docs[["doc_id", "lang"]].dropna().drop_duplicates(), on="doc_id")
    known = known[known.held_out & known.doc_id.isin(lettered)]
    assert (known.lang_pred == known.lang).mean() > 0.97
    assert (found[~found.doc_id.isin(lettered)].lang_pred == "und").all()


def test_document_quality(spark, folder):
    docs = table(folder, "documents")
    found = jobs.document_quality(spark, folder).toPandas()
    assert len(found) == len(docs) and found.score.between(0, 1).all()
    labels = table(folder, "labels")[["doc_id", "quality"]].dropna().drop_duplicates("doc_id")
    held = found[found.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held.quality).mean() > 0.9
    ranks = held.score.rank()
    good = held.quality == 1
    assert (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum()) > 0.9


def test_licensed_documents(spark, folder):
    docs, expected = table(folder, "documents"), []
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for doc, text in zip(docs.doc_id, docs.text):
        words, at, labels = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER)), [], set()
        for phrase, label in ((name.split(), label) for name, label in names.items()):
            own = [i for i, word in enumerate(words) if word == phrase[0] and words[i : i + len(phrase)] == phrase]
            at += own
            labels |= {label for _ in own}
        expected.append((doc, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))))
    found = jobs.licensed_documents(spark, folder).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(map(repr, expected))
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score > 0) == bool(r.labels) for r in found)


def test_conversation_perspectives(spark, folder):
    turns = table(folder, "conversations").drop_duplicates()
    found = jobs.conversation_perspectives(spark, folder).toPandas()
    speakers = turns[turns.role.notna() & (turns.role != "system")][["conv_id", "role"]].drop_duplicates()
    assert sorted(map(tuple, found[["conv_id", "assistant"]].to_numpy())) == sorted(map(tuple, speakers.to_numpy()))
    texts = turns.groupby(["conv_id", "role"]).text.apply(lambda t: sorted((x or "") for x in t))
    for row in found.itertuples():
        own = sorted(row.text[s["start"] : s["end"]].removesuffix("<|im_end|>") for s in row.train)
        assert own == texts[row.conv_id, row.assistant]
