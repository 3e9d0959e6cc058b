"""Find credentials in texts with a random forest.

Any word of letters and digits may be a key, a digest, a part number or a file name, and
whatever is assigned to a password may be one or a plain word.  The forest tells them
apart by the candidate's length, its character transitions, how much of it the corpus's
own dictionary covers, whether it is part of a path, and what stands next to it.  It learns from labelled findings; ``planted_findings`` makes them by
putting generated credentials and look-alikes into the corpus's own sentences.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.added_columns import unused_name
from medlake.llm.text_batches import blocks_of_rows, release_worker_cache

#: A word of key letters with both a digit and a letter.
CANDIDATE = re.compile(r"(?<![\w+/\-])(?=[A-Za-z_+/\-]*\d)(?=[\d_+/\-]*[A-Za-z])[\w+/\-]{12,}={0,2}", re.ASCII)
#: A word that begins as the keys of well-known services do.
PREFIXED = re.compile(r"(?<![A-Za-z0-9])(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|[sr]k_(?:live|test)_|xox[abeprs]-|glpat-)"
                      r"[^\s\"'`<>,;()\[\]{}]*[^\s\"'`<>,;()\[\]{}.:!?\\]")
_ANNOUNCED = (r"(?i:passw(?:or)?d|pwd|secret|token|api[_\-]?key|access[_\-]?key|auth|bearer|credential|private)"
              r"(?:s|[_\-A-Z][\w\-]{0,40})?[\\\"'`\])]{0,4}\s{0,9}(?::=|=>|={1,3}|:)\s{0,9}")
#: What is assigned to a name with a credential word: all between quotes, or up to white space or a quote.
ASSIGNED = re.compile(_ANNOUNCED + r"""(?="((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`"""
                      r"""|\\?["'`]?([^\s"'`]*[^\s"'`.,;:()\[\]{}\\]))""")
_ASSIGNS = re.compile(_ANNOUNCED + r"""\\?["'`]?$""")
#: Words that announce a credential, and words that announce something harmless.
SECRET_WORDS = frozenset("password passwd pwd secret token apikey api_key access_key auth bearer credential private".split())
HARMLESS_WORDS = frozenset("sha sha1 sha256 md5 digest checksum commit revision uuid guid version build etag id ref".split())
FEATURES = ["length", "class_changes", "digits", "capitals", "letter_kinds", "dictionary", "path", "secret_word", "harmless_word",
            "symbols", "assigned", "known_prefix"]
_NEAR = 40
#: Credentials from this length on are masked inside longer words too.
_LONG = 12
_WORD = re.compile(r"[a-z]{3,}")
_COLUMNS = ", ".join(f"{name} double" for name in FEATURES)


def dictionary_words(docs: DataFrame, text_col: str = "text", words: int = 20_000) -> frozenset[str]:
    """The most frequent words of 3 to 12 small letters in all texts."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_worker_cache()
        counts: Counter = Counter()

        def take():
            kept = [(w, n) for w, n in counts.items() if 3 <= len(w) <= 12 and w.isascii() and w.isalpha() and w.islower()]
            counts.clear()
            return pa.record_batch({"word": pa.array([w for w, _ in kept], pa.string()),
                                    "n": pa.array([n for _, n in kept], pa.int64())})
        for _, texts in blocks_of_rows(batches, text_at=0):
            for text in texts:
                counts.update(text.split())
            if len(counts) > 500_000:
                yield take()
        yield take()

    found = docs.select(text_col).mapInArrow(task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r["word"] for r in found.orderBy(F.desc("n"), "word").limit(words).collect())


def candidates(text: str) -> list[tuple[int, int]]:
    """Where the text may have a credential; a candidate can lie in a longer one."""
    return sorted({m.span() for pattern in (CANDIDATE, PREFIXED) for m in pattern.finditer(text)}
                  | {m.span(m.lastindex) for m in ASSIGNED.finditer(text)})


def _covered(word: str, dictionary: frozenset[str]) -> float:
    """Share of the characters that lie in dictionary words, longest words first."""
    done, at = 0, 0
    while at < len(word):
        size = next((n for n in range(min(12, len(word) - at), 2, -1) if word[at:at + n] in dictionary), 0)
        done += size
        at += size or 1
    return done / len(word)


def features(text: str, start: int, end: int, dictionary: frozenset[str]) -> tuple[float, ...]:
    """What the forest knows of the candidate ``text[start:end]``, in the order of ``FEATURES``."""
    word, before, after = text[start:end], text[max(0, start - _NEAR):start], text[end:end + _NEAR]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in word]
    near = set(re.findall(r"[a-z0-9_]+", before.lower())[-3:]) | set(re.findall(r"[a-z0-9_]+", after.lower())[:1])
    stem = {part for w in near for part in (w, *w.split("_"))}
    return (float(len(word)), sum(a != b for a, b in zip(kinds, kinds[1:])) / len(word), kinds.count("d") / len(word),
            kinds.count("u") / len(word), len(set(word)) / len(word), _covered(word.lower(), dictionary),
            float("/" in word or before[-1:] in ("/", "\\", ".") or after[:1] in ("/", "\\") or "://" in before[-12:]),
            float(not SECRET_WORDS.isdisjoint(stem)), float(not HARMLESS_WORDS.isdisjoint(stem)),
            kinds.count("s") / len(word), float(bool(_ASSIGNS.search(before))), float(bool(PREFIXED.match(word))))


#: Values that say something of a credential and are none.
_PLAIN = "none null true false required optional missing invalid expired string text value changed empty hidden unknown".split()


def _made_up(rng: random.Random, words: list[str]) -> tuple[str, str, str, int]:
    """What stands before, the candidate, what stands after, and 1 for a credential.

    All credentials are generated; plain values are also taken from ``words``.
    """
    def draw(letters: str, low: int, high: int) -> str:
        while True:
            word = "".join(rng.choices(letters, k=rng.randint(low, high)))
            if CANDIDATE.fullmatch(word):
                return word
    hexa, mixed = "0123456789abcdef", string.ascii_letters + string.digits
    cue, sign = rng.choice(sorted(SECRET_WORDS)), rng.choice(["=", " = ", ": ", " ", '="', ' = "'])
    if rng.random() < 0.3:
        cue = cue.upper()
    harmless = rng.choice(sorted(HARMLESS_WORDS)) + rng.choice([" ", ": ", "="])
    quote = rng.choice(["", '"', "'"])
    assigned = cue + rng.choice(["=", " = ", ": ", ":"]) + quote
    plain = [w for w in (w.strip(string.punctuation) for w in words) if w.isalpha()] or _PLAIN

    def free(letters: str, low: int, high: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(low, high)))

    def phrase() -> str:
        at = rng.randrange(len(plain))
        return " ".join(plain[at:at + rng.randint(2, 8)]) if quote else plain[at]

    return rng.choice([
        lambda: (cue + sign, draw(hexa, 16, 48), '"' * sign.endswith('"'), 1),
        lambda: (cue + sign, draw(mixed, 12, 48), '"' * sign.endswith('"'), 1),
        lambda: ("", "AKIA" + free(string.ascii_uppercase + rng.choice(["", "234567"]), 16, 16), "", 1),
        lambda: ("", rng.choice(["ghp_", "sk_live_", "xoxb-", "glpat-"]) + free(mixed, 20, 40), "", 1),
        lambda: (assigned, free(mixed, 6, 16), quote, 1),
        lambda: (assigned, free(string.ascii_letters, 8, 24), quote, 1),
        lambda: (assigned, free(mixed + "!#$%&*+-@^_~?", 6, 24), quote, 1),
        lambda: (assigned, rng.choice([str.title, str.lower])(rng.choice(plain)) + free("!#$@_-.", 0, 1) + free(string.digits, 1, 4)
                 + rng.choice(["", "!", "#", rng.choice(plain).title() + free(string.digits, 1, 3)]), quote, 1),
        lambda: (assigned, rng.choice(plain), quote, 0),
        lambda: (assigned, phrase(), quote, 0),
        lambda: (assigned, rng.choice(_PLAIN), quote, 0),
        lambda: (cue + rng.choice(["s=", "s: ", " = ", ": "]), str(rng.randint(0, 10 ** rng.randint(1, 6))), "", 0),
        lambda: (cue + rng.choice(["=", " = "]), rng.choice(["self", "config", "os.environ", "request", "args", "settings"])
                 + rng.choice([".", "_", ".get_"]) + rng.choice([cue.lower(), *_PLAIN]), rng.choice(["", "()", ","]), 0),
        lambda: (harmless, draw(hexa, 16, 64), "", 0),
        lambda: (harmless, str(uuid.UUID(int=rng.getrandbits(128))), "", 0),
        lambda: ("", draw(hexa, 16, 40), "", 0),
        lambda: ("https://", f"{draw(mixed, 12, 20)}/{draw(mixed, 12, 20)}", "/index.html", 0),
        lambda: ("", f"part-{rng.randint(0, 99999):05d}-{rng.choice(['data', 'report', 'image'])}", ".csv", 0),
        lambda: ("", f"{rng.choice(['chapter', 'version', 'section', 'figure', 'appendix'])}-{rng.randint(1, 9999):04d}", "", 0),
    ])()


def planted_findings(docs: DataFrame, text_col: str = "text", count: int = 6000, seed: int = 7, stretch: int = 400) -> DataFrame:
    """Labelled findings: generated candidates put between words of up to ``count`` texts.

    Of each text a stretch of ``stretch`` characters is taken, from anywhere in it.

    Returns ``text``, ``start``, ``end`` and ``label``.  Without any text the
    candidates stand alone.
    """
    rng = random.Random(seed)
    share = min(1.0, 2 * count / max(1, docs.count()))
    drawn = docs.where((F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) <= share * (1 << 30)) & F.col(text_col).isNotNull())
    begin = 1 + F.pmod(F.xxhash64(text_col, F.lit(seed)), F.greatest(F.length(text_col) - stretch, F.lit(1)))
    texts = [r["text"].split() for r in drawn.select(F.substring(text_col, begin.cast("int"), F.lit(stretch)).alias("text"))
             .orderBy(F.xxhash64("text"), "text").limit(count).collect()] or [[]]
    rows = []
    for k in range(count):
        words = texts[k % len(texts)]
        at, (before, word, after, label) = rng.randint(0, len(words)), _made_up(rng, words)
        left = " ".join(words[:at]) + " " + before
        rows.append((left + word + after + " " + " ".join(words[at:]), len(left), len(left) + len(word), label))
    return docs.sparkSession.createDataFrame(pd.DataFrame(rows, columns=["text", "start", "end", "label"]))


def fit_forest(findings: DataFrame, dictionary: frozenset[str]) -> PipelineModel:
    """Train on labelled findings (``text``, ``start``, ``end``, ``label`` 1 for a credential)."""
    @F.pandas_udf(_COLUMNS)
    def describe(text: pd.Series, start: pd.Series, end: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(*row, dictionary) for row in zip(text, start, end)], columns=FEATURES)

    rows = findings.dropna().select(F.col("label").cast("double"), describe("text", "start", "end").alias("f")).select("label", "f.*")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            RandomForestClassifier(numTrees=40, maxDepth=8, seed=1)]).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel, dictionary: frozenset[str], id_col: str = "doc_id",
                 text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per credential found in the whole texts.

    Returns ``id_col``, ``text_key`` (a hash of the text), ``start``, ``end`` (character
    positions), ``secret`` and ``score``.  Null and empty texts have none; repeated rows repeat their findings, and a
    finding may lie in a longer one.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks_of_rows(batches):
            found = [(k, start, end, t[start:end], *features(t, start, end, dictionary))
                     for k, t in enumerate(texts) for start, end in candidates(t)]
            if found:
                at, start, end, word, *values = zip(*found)
                yield pa.record_batch({"id": rows.column(0).take(pa.array(at)),
                                       "text_key": rows.column(2).take(pa.array(at)), "start": pa.array(start, pa.int64()),
                                       "end": pa.array(end, pa.int64()), "secret": pa.array(word),
                                       **dict(zip(FEATURES, map(pa.array, values)))})

    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
             .mapInArrow(task, f"id {kind}, text_key long, start long, end long, secret string, {_COLUMNS}"))
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= threshold).select(F.col("id").alias(id_col), "text_key", "start", "end", "secret", "score")


def redact_secrets(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   mask: str = "[secret]") -> DataFrame:
    """Replace each document's credentials by ``mask``; all rows and columns stay.

    ``secrets`` are what ``find_secrets`` found in ``docs``; texts without an id or of
    equal ids are told apart.  A credential goes wherever the document has it, a short one only as a whole word.
    """
    own_id, key, hidden = (unused_name(docs.columns, name) for name in ("_id", "_key", "_secrets"))
    found = (secrets.groupBy(F.col(id_col).alias(own_id), F.col("text_key").alias(key))
             .agg(F.collect_set("secret").alias(hidden)))
    same_text = F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(text_col) == F.col(key))

    @F.pandas_udf("string")
    def redact(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, words in zip(texts, found):
            if text is not None and words is not None:
                words = sorted(words, key=len, reverse=True)
                for word in words:
                    if len(word) >= _LONG:
                        text = text.replace(word, mask)
                if short := "|".join(re.escape(word) for word in words if len(word) < _LONG):
                    text = re.sub(rf"{re.escape(mask)}|(?<!\w)(?:{short})(?!\w)", lambda _: mask, text)
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.join(found, same_text, "left").withColumn(text_col, redact(text_col, hidden)).select(*(F.col(f"`{c}`") for c in docs.columns))
