"""Personal data in texts: strict patterns, and further spans accepted by a weakly supervised classifier.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and international phone numbers;
these spans are always reported. Looser patterns propose more: written-out addresses ("(at)"), IPv6,
card-like numbers with a wrong check digit and phone numbers without a country code. On all spans
three labelers vote or abstain: the pattern's strictness, a gazetteer (top-level domains, issuers,
reserved networks, area-code shapes) and the words before the span. Expectation-maximisation
estimates from the votes how reliable each labeler is, and its soft labels train a naive Bayes
classifier on the form and surroundings of spans, which decides on the looser ones.

Everything runs in DataFrame functions. What leaves the cluster is a table of vote patterns and their
counts, whose size depends on the number of patterns and not on the data. Patterns use possessive
repeats and anchored starts, so that very long texts take linear time and no deep recursion.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z]{2,24}){1,3}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
}
#: What a text must contain for a pattern to be worth trying.
_NEEDS = {"email": "contains(text, '@')", "ip": "digits", "card": "digits", "phone": "digits AND contains(text, '+')"}
_LOOSE_NEEDS = {"email": "contains(text, 'at)') OR contains(text, 'at]')", "ip": "digits AND contains(text, ':')",
                "card": "digits", "phone": "digits"}
_VALID = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), p -> length(ltrim('0', p)) <= 3 AND cast(concat('0', right(ltrim('0', p), 3)) AS int) <= 255)",
    "card": "length(translate(s.value, ' -', '')) BETWEEN 16 AND 19 AND luhn_check(translate(s.value, ' -', ''))",
    "phone": "length(translate(s.value, '+ ().-', '')) BETWEEN 8 AND 15",
}
_GAZETTEER = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|eu|de|fr|es|uk|it|nl|ch|at|us|ca)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|255)",
    "card": r"^[3-6]",
    "phone": r"^(\+[1-9]|\(?0|\(?[2-9])",
}
_CUES = {
    "email": r"mail|contact|write|correo|courriel|kontakt",
    "ip": r"\bip\b|address|host|server|login|dirección|adresse",
    "card": r"card|visa|master|credit|tarjeta|carte|karte",
    "phone": r"phone|call|tel|mobile|fax|móvil|teléfono|portable|telefon|handy",
}
_AGAINST = r"version|isbn|issn|order|invoice|serial|article|section|pedido|commande|bestell"
_FEATURES = ("size", "breaks", "left", "gazetteer", "context")


def personal_data(documents: DataFrame, text_col: str = "text", strict_col: str = "strict", spans_col: str = "spans") -> DataFrame:
    """The rows with two arrays of (kind, start, end) added, in place of any columns of those names.

    Offsets count code points from 0, end exclusive; null texts are empty. Strict spans of one kind do
    not overlap; an added span overlaps no other. Both arrays are in the order of KINDS, then start.
    The texts are read twice, once to train the classifier and once to apply it.
    """
    kept = [f"`{c}`" for c in documents.columns if c not in (strict_col, spans_col)]
    accepted = _accepted(_proposed(documents.select(F.col(text_col).alias("text"))).select("found.*"))
    plain = "transform({}, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end))"
    both = f"concat(found.strict, filter(found.loose, s -> {accepted}))"
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(text_col).alias("text"))
    spans = _proposed(rows).select("row", F.expr(plain.format("found.strict")).alias("strict"), F.expr(plain.format(both)).alias("spans"))
    ordered = F.concat(*[F.expr(f"array_sort(filter(spans, s -> s.kind = '{k}'))") for k in KINDS])
    return spans.select(*[F.col(f"row.{c}") for c in kept], F.col("strict").alias(strict_col), ordered.alias(spans_col))


def _proposed(rows: DataFrame) -> DataFrame:
    """Rows with a column found: the strict spans, and looser ones that overlap neither them nor each other."""
    # the two characters that mark matches are replaced in the text, one for one
    text = F.translate(F.coalesce("text", F.lit("")), "\x01\x02", "\x03\x03")
    others = [c for c in rows.columns if c != "text"]
    matched = rows.select(*others, text.alias("text")).withColumn("digits", F.col("text").rlike("[0-9]")).select(
        *others, *[_matches(_STRICT[k], _NEEDS[k]).alias(f"strict_{k}") for k in KINDS],
        *[_matches(_LOOSE[k], _LOOSE_NEEDS[k]).alias(f"loose_{k}") for k in KINDS])
    strict = F.concat(*[F.expr(f"transform(filter(strict_{k}, s -> {_VALID[k]}), s -> {_described(k, 1)})") for k in KINDS])
    loose = F.concat(*[F.expr(f"transform(loose_{k}, s -> {_described(k, 0)})") for k in KINDS])
    return matched.select(*others, strict.alias("strict"), loose.alias("loose")).select(*others, F.struct("strict", F.expr(
        "filter(loose, (s, i) -> NOT exists(strict, t -> t.start < s.end AND s.start < t.end) AND "
        "NOT exists(slice(loose, 1, i), t -> t.start < s.end AND s.start < t.end))").alias("loose")).alias("found"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of spans that overlap, all characters go."""
    merged = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] >= a["at"], F.concat(a["out"], F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
            .otherwise(a["out"]).alias("out")))
    return F.when(F.size(spans) > 0, F.concat(merged["out"], F.substr(text, merged["at"] + 1))).otherwise(text)


def _matches(pattern: str, needs: str) -> Column:
    """Matches of a pattern with their offsets and the text before them.

    The pattern's matches are marked, the text is cut at the marks, and lengths of the pieces add up to offsets.
    """
    escaped = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        CASE WHEN {needs} THEN aggregate(
            split(regexp_replace(text, '{escaped}', '\x01$0\x02'), '\x01'),
            named_struct('at', -1, 'before', '', 'found', cast(array() AS array<struct<start: int, end: int, value: string, before: string>>)),
            (a, p) -> named_struct(
                'at', if(a.at < 0, length(p), a.at + length(p) - 1),
                'before', right(if(a.at < 0, p, substring(p, length(substring_index(p, '\x02', 1)) + 2)), 30),
                'found', if(a.at < 0, a.found, concat(a.found, array(named_struct(
                    'start', a.at, 'end', a.at + length(substring_index(p, '\x02', 1)),
                    'value', substring_index(p, '\x02', 1), 'before', a.before))))),
            a -> a.found)
        ELSE cast(array() AS array<struct<start: int, end: int, value: string, before: string>>) END""")


def _described(kind: str, strict: int) -> str:
    """A span with the votes on it and its features, each of a few values."""
    sql = lambda pattern: pattern.replace("\\", "\\\\")
    return f"""named_struct('kind', '{kind}', 'start', s.start, 'end', s.end, 'strict', {strict},
        'gazetteer', if(s.value rlike '{sql(_GAZETTEER[kind])}', 1, -1),
        'context', CASE WHEN lower(s.before) rlike '{sql(_CUES[kind])}' THEN 1 WHEN lower(s.before) rlike '{_AGAINST}' THEN -1 ELSE 0 END,
        'size', least((s.end - s.start) div 4, 8),
        'breaks', least(length(regexp_replace(s.value, '[A-Za-z0-9]', '')), 6),
        'left', CASE WHEN s.before = '' OR s.before rlike '\\\\s$' THEN 0 WHEN s.before rlike '[A-Za-z0-9]$' THEN 1 ELSE 2 END)"""


def _accepted(spans: DataFrame) -> str:
    """SQL condition on a span s: the classifier trained on these spans finds it more likely personal than not."""
    votes = spans.select(F.explode(F.concat("strict", "loose")).alias("s")).groupBy("s.kind", "s.strict", *[f"s.{f}" for f in _FEATURES]).count()
    rows = [r.asDict() for r in votes.collect()]  # at most 4 * 2 * 9 * 7 * 3 * 2 * 3 rows
    conditions = []
    for kind in KINDS:
        own = [r for r in rows if r["kind"] == kind]
        soft = estimate_labels([((r["strict"], r["gazetteer"], r["context"]), r["count"]) for r in own])
        prior, weights = _train([({f: r[f] for f in _FEATURES}, r["count"], p) for r, p in zip(own, soft, strict=True)])
        terms = [f"CASE s.{f} " + " ".join(f"WHEN {v} THEN {w:.6f}D" for v, w in sorted(by.items())) + " ELSE 0D END" for f, by in weights.items()]
        conditions.append(f"(s.kind = '{kind}' AND {prior:.6f}D + " + " + ".join(terms or ["0D"]) + " > 0)")
    return "(" + " OR ".join(conditions) + ")"


def estimate_labels(votes: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that spans with each vote pattern are personal data, by expectation-maximisation.

    votes: pattern (a vote of each labeler) and its count. Labelers are taken to err independently;
    how often each gives which vote on either class is estimated together with the classes, starting
    from the share of votes in favour.
    """
    soft = [(1 + sum(v > 0 for v in pattern)) / (2 + len(pattern)) for pattern, _ in votes]
    for _ in range(rounds if votes else 0):
        size = [1.0, 1.0]
        given = defaultdict(lambda: 0.5)
        for (pattern, n), p in zip(votes, soft, strict=True):
            for label, share in ((1, p), (0, 1 - p)):
                size[label] += n * share
                for k, v in enumerate(pattern):
                    given[label, k, v] += n * share
        odds = [math.log(size[1] / size[0]) + sum(math.log(given[1, k, v] / size[1]) - math.log(given[0, k, v] / size[0])
                                                 for k, v in enumerate(pattern)) for pattern, _ in votes]
        soft = [1 / (1 + math.exp(-max(-30.0, min(30.0, z)))) for z in odds]
    return soft


def _train(examples: list[tuple[dict[str, int], int, float]]) -> tuple[float, dict[str, dict[int, float]]]:
    """Naive Bayes: log odds before any evidence, and what each value of each feature adds."""
    yes = 1 + sum(n * p for _, n, p in examples)
    no = 1 + sum(n * (1 - p) for _, n, p in examples)
    sums: dict[str, dict[int, list[float]]] = defaultdict(lambda: defaultdict(lambda: [0.5, 0.5]))
    for features, n, p in examples:
        for f, v in features.items():
            sums[f][v][0] += n * p
            sums[f][v][1] += n * (1 - p)
    return math.log(yes / no), {f: {v: math.log(a / yes) - math.log(b / no) for v, (a, b) in by.items()} for f, by in sums.items()}
