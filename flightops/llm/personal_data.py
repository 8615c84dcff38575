"""Personal data in documents: exact patterns, and spans that weak labelers agree on.

Four patterns state what surely is an e-mail address, IP address, card or phone
number.  Further candidates are tokens with digits in them.  Labelers look at a
candidate's form (regular expressions), at the words before it (gazetteer) and
at its place in the sentence (context), and vote or abstain.  A label model
estimates their reliability without labels; its probabilities train a naive
Bayes classifier on the candidate's features, which decides.  All of it is
column expressions and small aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.expressions import bind, matches
from flightops.llm.label_model import fit_label_model, vote_patterns
from flightops.llm.stage import stored

# Possessive quantifiers and the look-behinds keep the search linear on long
# runs; \G lets a match start right where the last one ended.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TOKEN = r"(?<![A-Za-z0-9_@.+/-])[A-Za-z_@.+/-]*+[0-9][A-Za-z0-9_@.+/-]*+"

#: Words that announce something private, in the languages of the corpus.
GAZETTEER = ("account", "api", "card", "cuenta", "iban", "key", "konto", "mail", "mot de passe", "pass", "password",
             "passwort", "phone", "secret", "ssn", "tel", "telefon", "token")
KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 16


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """Spans (start, end, match) of each kind; matches that fail their test are dropped."""
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def found(pattern: str, sign: str, test) -> Column:
        return F.when(F.contains(text, F.lit(sign)), F.filter(matches(text, pattern), test)).otherwise(none)

    def card(span: Column) -> Column:
        return bind(_digits(span["match"]), lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(False))

    return {
        "email": found(EMAIL, "@", lambda s: F.lit(True)),
        "ip": found(IP, ".", lambda s: s["match"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
        "card": F.filter(matches(text, CARD), card),
        "phone": found(PHONE, "+", lambda s: F.length(_digits(s["match"])).between(8, 15)),
    }


def candidates(text: Column, known: Column) -> Column:
    """Tokens with a digit outside the `known` spans, each with its votes and features."""
    def described(span: Column) -> Column:
        token, start = span["match"], span["start"]
        before = F.lower(F.substring(text, F.greatest(F.lit(1), start + 1 - CONTEXT_CHARS),
                                     F.least(start, F.lit(CONTEXT_CHARS))))
        digits = F.length(_digits(token))
        announced = before.rlike(rf"(?:^|[^a-z])(?:{'|'.join(GAZETTEER)})[^a-z]*$")
        assigned = before.rlike(r"[=:][\x20]?[\"']?$")
        return F.struct(
            start.alias("start"), span["end"].alias("end"),
            F.when(token.rlike(r"^[0-9a-fA-F]{16,}$") | (digits >= 9), 1).when(digits < 7, -1)
            .otherwise(0).alias("form"),
            F.when(announced, 1).when(digits < 5, -1).otherwise(0).alias("gazetteer"),
            F.when(assigned, 1).when(before.rlike(r"[a-z][\x20]$"), -1).otherwise(0).alias("context"),
            F.least(F.floor(F.length(token) / 8), F.lit(4)).cast("int").alias("length"),
            F.floor(4 * digits / F.length(token)).cast("int").alias("digits"),
            announced.cast("int").alias("announced"), assigned.cast("int").alias("assigned"))

    free = F.filter(matches(text, TOKEN), lambda c: ~F.exists(
        known, lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    return F.transform(free, described)


LABELERS = ["form", "gazetteer", "context"]
FEATURES = ["length", "digits", "announced", "assigned"]


def fit_span_classifier(spans: DataFrame) -> dict[str, dict[int, float]]:
    """Naive Bayes weights for each feature value, trained on the label model's probabilities.

    `spans` has the votes and features of every candidate.  The result also has
    the prior log odds under the name "prior".
    """
    patterns = vote_patterns(spans, LABELERS + FEATURES)
    model = fit_label_model(patterns, LABELERS)
    p = model.posterior({r: F.col(r) for r in LABELERS})
    weighed = patterns.select(*FEATURES, (F.col("n") * p).alias("true"), (F.col("n") * (1 - p)).alias("false"))
    values = weighed.select(F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                                for f in FEATURES])).alias("x"), "true", "false")
    sums = values.groupBy("x.feature", "x.value").agg(F.sum("true").alias("true"), F.sum("false").alias("false"))
    weights: dict[str, dict[int, float]] = {f: {} for f in FEATURES}
    rows = sums.collect()
    true = sum(r["true"] for r in rows) / len(FEATURES) + 1
    false = sum(r["false"] for r in rows) / len(FEATURES) + 1
    for r in rows:
        weights[r["feature"]][r["value"]] = math.log((r["true"] + 0.5) / true) - math.log((r["false"] + 0.5) / false)
    return weights | {"prior": {0: math.log(true / false)}}


def _probability(span: Column, weights: dict[str, dict[int, float]]) -> Column:
    odds = F.lit(weights["prior"][0])
    for feature in FEATURES:
        for value, weight in sorted(weights[feature].items()):
            odds = odds + F.when(span[feature] == value, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.9) -> DataFrame:
    """Spans of personal data in every document.

    Returns one row per input row: doc_id and, for each of email, ip, card,
    phone and private (further tokens that the classifier gives a probability
    of `least` or more), an array of spans with start and end in code points,
    end exclusive.  Null texts count as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    based = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text")).withColumns(base_spans(F.col("text")))
    bare = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k)
            for k in KINDS]
    spans = stored(based.select("doc_id", *bare, candidates(F.col("text"), F.concat(*KINDS)).alias("tokens")), "spans")
    weights = fit_span_classifier(spans.select(F.explode("tokens").alias("token")).select("token.*"))
    private = F.transform(F.filter("tokens", lambda s: _probability(s, weights) >= least),
                          lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return spans.select("doc_id", *KINDS, private.alias("private"))


def span_list(*kinds: str) -> Column:
    """`kind:start:end` of all spans of the given columns, comma-joined."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(named, kinds)), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(span_list(*KINDS), 256).alias("base_sha256"),
                        span_list(*KINDS, "private").alias("spans"))
