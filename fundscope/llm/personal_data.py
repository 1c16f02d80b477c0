"""Personal data in texts: labelers vote on candidate spans, and a classifier learns from their votes.

Patterns propose spans; every run of capitalised words may be a person's name. Three labelers vote for or against each, or abstain: one by its exact format, one
by lists of known names and prefixes, one by the words before it. Expectation-maximisation over the counts of
all vote patterns in the corpus estimates how reliable each labeler is, and so how likely each pattern
marks personal data. A logistic model of votes and shape is trained on these likelihoods and decides
about every span. E-mail and IP addresses, card and phone numbers that pass their checks always count.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "name")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behinds only skip starts inside a run of digits, where no match can begin.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}")
_KNOWN_SECRET = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|(?:[0-9a-f]{2}){8,}|[A-Za-z0-9_+/-]*(?:[0-9][A-Za-z]+){5,}[A-Za-z0-9_+/-]*")

# Titles and first names that speak for a person's name, and words that speak against one.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
FIRST_NAMES = """Alexander Alice Ana Andrea Anna Antonio Carlos Carmen Charles Christine David Elena Elizabeth Emily Emma Eva François
Hans Heinrich Isabel Jacques James Javier Jean Jennifer John José Juan Julia Karl Klaus Laura Linda Lucia Manuel Maria Marie Mary
Michael Michel Miguel Nicolas Pablo Patricia Paul Peter Petra Philippe Pierre Robert Sarah Sofia Sophie Susan Thomas William
Wolfgang""".split()
NO_NAMES = """Apache Avenue Bank Street Road City Company Corporation Department Foundation General Group Inc Institute International
License Limited Ltd Ministry National New North South East West Public Software States United University Version January February
March April June July August September October November December Monday Tuesday Wednesday Thursday Friday Saturday Sunday""".split()
ANNOUNCING = ("name", "dear", "contact", "author", "by", "from", "signed", "regards", "sincerely")
MAX_NAME_WORDS = 3
_WORD = rf"(?!(?:{'|'.join(TITLES)})\b)[A-ZÀ-ÖØ-Þ](?:['’-]?[A-ZÀ-ÖØ-Þ]?[a-zß-öø-ÿ])+"
_NAME = re.compile(rf"(?<!\w)(?!(?:{'|'.join(ANNOUNCING).title()})\b)(?:(?:{'|'.join(TITLES)})\b\.? {_WORD}|{_WORD} {_WORD})(?: {_WORD})*")
_ANNOUNCED = re.compile(rf"\b(?:{'|'.join(ANNOUNCING)})\W*$")
# Names seldom follow an article.
_AFTER_ARTICLE = re.compile(r"\b(?:the|an?|der|die|das|les?|la|el|los|las)\s$")
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es uk eu ch at it nl pl us ca".split())
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "22")
COUNTRY_CODES = ("1", "33", "34", "49", "44", "41", "43", "39", "31", "48", "52", "54", "57", "7", "81", "86", "91")
PLACEHOLDERS = ("example", "changeme", "xxxx", "placeholder", "00000000", "12345678")
CUES = {
    "email": ("mail", "contact", "write", "@"), "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "secret": ("password", "passwd", "token", "secret", "key", "auth"),
}
CUE_REACH = 24
EM_ROUNDS, FIT_ROUNDS = 50, 400
START_SHARES = np.array([0.1 if kind == "name" else 0.5 for kind in KINDS])  # most capitalised words aren't names
MIN_SHARE = 0.05  # of a kind's candidates; lets the first names be found in a corpus that has hardly any

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address ends at the first ``@`` after its local part, so only the text before an ``@`` is read."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        else:
            free = at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers that pass their checks; per kind without overlap."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((*found.span(), "ip"))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*found.span(), "card"))
    for found in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append((*found.span(), "phone"))
    return spans


def candidates(text: str) -> list[Span]:
    spans = base_spans(text)
    if _DIGIT.search(text):
        spans += [(*m.span(), "secret") for m in _SECRET.finditer(text) if re.search("[A-Za-z]", m[0])]
    return spans + [(*m.span(), "name") for m in _NAME.finditer(text)]


def _name_words(value: str) -> list[str]:
    """The words of a name, without its title."""
    words = value.split()
    return words[1:] if words[0].rstrip(".") in TITLES else words


def _format_vote(kind: str, value: str) -> int:
    if kind == "email":
        return 1 if re.fullmatch(r"[A-Za-z]{2,10}", value.rpartition(".")[2]) else -1
    if kind == "ip":
        return -1 if re.search(r"(?:^|\.)0[0-9]", value) else 1
    if kind == "secret":
        return 1 if _KNOWN_SECRET.fullmatch(value) else -1
    if kind == "name":
        words = _name_words(value)
        return 1 if len(set(words)) == len(words) <= MAX_NAME_WORDS and len(words[-1]) > 2 else -1
    return 1 if re.fullmatch(r"\+?[0-9]+(?:[ -]?[0-9().]+)*", value) else 0


def _list_vote(kind: str, value: str) -> int:
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return 1 if value.rpartition(".")[2].lower() in TOP_DOMAINS else -1
    if kind == "ip":
        return -1 if value.startswith(("0.", "10.", "127.", "192.168.", "255.")) else 0
    if kind == "card":
        return 1 if digits.startswith(CARD_PREFIXES) else -1
    if kind == "phone":
        return 1 if digits.startswith(COUNTRY_CODES) else -1
    if kind == "secret":
        return -1 if any(word in value.lower() for word in PLACEHOLDERS) else 0
    words = _name_words(value)
    if any(word in NO_NAMES for word in words):
        return -1
    return 1 if len(words) < len(value.split()) or any(word in FIRST_NAMES for word in words) else 0


def _context_vote(kind: str, before: str) -> int:
    near = before.lower()
    if kind == "name":
        return 1 if _ANNOUNCED.search(near) else -1 if _AFTER_ARTICLE.search(near) else 0
    if any(cue in near for cue in CUES[kind]):
        return 1
    return -1 if re.search(r"(?:version|order|isbn|no\.|nr\.)\s*$", near) else 0


Pattern = tuple[int, int, int, int, int, int]


def pattern(text: str, span: Span) -> Pattern:
    """(kind, three votes, length class, share of digits in quarters)."""
    start, end, kind = span
    value = text[start:end]
    digits = sum(c.isdigit() for c in value)
    return (KINDS.index(kind), _format_vote(kind, value), _list_vote(kind, value),
            _context_vote(kind, text[max(0, start - CUE_REACH):start]), min(len(value).bit_length(), 7), 4 * digits // len(value))


def vote_likelihoods(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely each pattern marks personal data, from the labelers' agreement (Dawid-Skene).

    A labeler's reliability is its table P(vote | class), begun as right in 80% and smoothed by that prior.
    Kinds that always count are known to be personal data, so the labelers are measured by them too.
    """
    votes, kinds = patterns[:, 1:4] + 1, patterns[:, 0]
    prior = np.array([[[0.5, 0.3, 0.2], [0.1, 0.4, 0.5]]] * 3) * 10
    table, share = prior / prior.sum(axis=2, keepdims=True), START_SHARES.copy()
    likely = np.full(len(patterns), 0.5)
    for _ in range(EM_ROUNDS):
        log = [np.log(side) + sum(np.log(table[k, c, votes[:, k]]) for k in range(3))
               for c, side in enumerate((1 - share[kinds], share[kinds]))]
        likely = np.where(kinds < len(BASE_KINDS), 1, 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50))))
        for c, weight in enumerate((counts * (1 - likely), counts * likely)):
            for k in range(3):
                table[k, c] = np.bincount(votes[:, k], weight, 3) + prior[k, c]
        table /= table.sum(axis=2, keepdims=True)
        share = (np.bincount(kinds, counts * likely, len(KINDS)) + 10 * START_SHARES) / (np.bincount(kinds, counts, len(KINDS)) + 10)
        share = np.maximum(share, MIN_SHARE)
    return likely


def _features(patterns: np.ndarray) -> np.ndarray:
    sizes = (len(KINDS), 3, 3, 3, 8, 5)
    shifted = patterns + np.array([0, 1, 1, 1, 0, 0])
    return np.concatenate([np.eye(size)[shifted[:, k]] for k, size in enumerate(sizes)], axis=1)


def span_weights(counted: dict[Pattern, int]) -> np.ndarray:
    """Weights of the span classifier, from how often each vote pattern occurs.

    Every combination of votes on a name or secret takes part, also those that no span has: they don't count in
    the estimates, but teach the classifier what to say when one turns up in a corpus with few such spans.
    """
    possible = {(KINDS.index(kind), *votes, size, share): 0 for kind, shares in (("secret", (1, 2)), ("name", (0,)))
                for votes in itertools.product((-1, 0, 1), repeat=3) for size in (3, 4, 5) for share in shares}
    found = sorted((possible | counted).items())
    patterns, counts = np.array([p for p, _ in found]), np.array([n for _, n in found], dtype=float)
    target, inputs = vote_likelihoods(patterns, counts), _features(patterns)
    weight, weights = np.sqrt(np.maximum(counts, 1)), np.zeros(inputs.shape[1])
    weight /= weight.sum()
    for _ in range(FIT_ROUNDS):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (weight * (guess - target)) + 1e-4 * weights)
    return weights


def fit_span_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weights of the span classifier, from the vote patterns of all texts (a few thousand patterns at most)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                total.update(pattern(value, span) for span in candidates(value))
        yield pd.DataFrame([(*p, n) for p, n in total.items()], columns=[*"abcdef", "n"], dtype="int64")

    found = (docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
             .mapInPandas(count, "a long, b long, c long, d long, e long, f long, n long")
             .groupBy(*"abcdef").agg(F.sum("n").alias("n")).collect())
    return span_weights({tuple(row[:6]): row.n for row in found})


def spans_of(text: str | None, weights: np.ndarray) -> list[Span]:
    """Base spans and those that the classifier accepts, by start, then kind."""
    found = candidates(text or "")
    if not found:
        return []
    learned = [s for s in found if s[2] not in BASE_KINDS]
    accepted = set()
    if learned:
        scores = _features(np.array([pattern(text, s) for s in learned])) @ weights
        accepted = {s for s, score in zip(learned, scores) if score > 0}
    return sorted((s for s in found if s[2] in BASE_KINDS or s in accepted), key=lambda s: (s[0], KINDS.index(s[2])))


def with_personal_data(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "spans") -> DataFrame:
    """``docs`` with an array of (kind, start, end), in characters, end exclusive; empty for a null text."""
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "start": a, "end": b} for a, b, kind in spans_of(x, weights)] for x in texts], dtype=object)

    return docs.withColumn(name, find(F.coalesce(F.col(text), F.lit(""))))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind: ``[EMAIL]``."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, if there, follows. Null texts stay null."""
    weights = fit_span_model(docs)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else redacted(x, spans_of(x, weights)) for x in texts], dtype=object)

    cleaned = docs.withColumn("text", redact("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return cleaned


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the checked kinds, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, fit_span_model(docs)).drop("text")
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(spans, s -> s.kind IN {BASE_KINDS})"
    return found.select("doc_id", *[F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"), F.expr(written.format("spans")).alias("spans"))
