"""Personal data in texts: emails, IP addresses, payment cards and phone numbers.

Fixed patterns with checks (octets, Luhn digits, digit counts) give the base spans, which always
stand.  Generators with high recall propose more spans that may overlap those: number groups of
almost any format, and addresses written with "[at]" or "(at)".  Boosted trees rate each proposal by
its format and context; they learn from every document that holds a number or an address.
Personal are the proposals that a base span covers, and the base spans rewritten in their own context
to forms that the fixed patterns miss: numbers without country code, addresses spelt out.  Other
proposals count as not personal, except those whose form or context tells otherwise: nobody knows
about them, so they are left out.  Each half of the documents trains trees of its own, and the threshold
is calibrated on all documents, each rated by the trees that have not seen it.  A proposal that passes and touches no base span is added.  Where there is too
little to learn from, form and context alone decide.

The trees are written out as SQL expressions, so documents are scanned in one pass of Spark's own
functions, without a shuffle.  Positions count code points.  Null texts have no spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.common import read_table, staged

KINDS = ("email", "ip", "card", "phone")
#: Quantifiers with a second + never give back what they took: no match needs it, and long texts
#: stay cheap.  A match may begin inside a run of its characters only where the last match ended.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_NUMBER = r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20().-]{0,2}+[0-9]){8,18}+(?![0-9A-Za-z])"
_SPELT = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
          r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++")
_CONTEXT = 24
_NAMED = r"(?i)(?:tel|phone|call|fax|mobile|card|mail|contact)[^0-9]*$"
#: Forms that hardly anything but a phone number or an address has.
_PHONE_FORM = r"^\([0-9]{2,5}\)[\x20.-]?[0-9]|^[0-9]{3}([\x20.-])[0-9]{3}[\x20.-][0-9]{4}$"
_ADDRESS_FORM = r"[\[(]at[\])].*[A-Za-z]{2}$"
TREES = 12
DEPTH = 3
PRECISION = 0.995


def _found(text: Column, pattern: str) -> Column:
    """(start, end, value) of every match, in order."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(matches, F.split(text, pattern, -1), lambda m, gap: F.struct(
        m.alias("m"), F.length(gap).alias("gap")))
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    placed = F.aggregate(
        # The text behind the last match pairs with no match.
        F.filter(pairs, lambda p: p["m"].isNotNull()),
        F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + p["gap"] + F.length(p["m"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + p["gap"]).alias("start"),
                (done["at"] + p["gap"] + F.length(p["m"])).alias("end"),
                p["m"].alias("value")))).alias("spans")))
    return placed["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, needs: Column, only_valid: bool = True) -> Column:
    """Spans as (start, order, end, kind, value); texts without what ``needs`` asks are skipped."""
    found = _found(text, pattern)
    if only_valid:
        found = F.filter(found, lambda s: _valid(kind, s["value"]))
    spans = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    return F.when(needs, spans).otherwise(none)


def _with_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with the base spans and the proposals of the wide generators."""
    text = F.col("text")
    digits = F.col("_digits")
    needs = {"email": F.contains(text, F.lit("@")), "ip": digits, "card": digits,
             "phone": F.contains(text, F.lit("+"))}
    spelt = F.contains(text, F.lit("at]")) | F.contains(text, F.lit("at)"))
    return (documents.withColumn("text", F.coalesce("text", F.lit("")))
            .withColumn("_digits", F.col("text").rlike("[0-9]"))
            .withColumn("base", F.array_sort(F.concat(*[
                _spans(text, k, _PATTERNS[k], needs[k]) for k in KINDS])))
            .withColumn("proposed", F.concat(_spans(text, "phone", _NUMBER, digits, False),
                                             _spans(text, "email", _SPELT, spelt, False)))
            .drop("_digits"))


def _before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - _CONTEXT, F.lit(0)) + 1,
                       F.least(span["start"], F.lit(_CONTEXT)))


def _telling(text: Column, span: Column) -> Column:
    """Whether form or context speak for personal data."""
    number = F.length(_digits(span["value"])).between(9, 15) & (
        span["value"].rlike(_PHONE_FORM) | _before(text, span).rlike(_NAMED))
    return F.when(span["kind"] == "email", span["value"].rlike(_ADDRESS_FORM)).otherwise(number)


def _rewritten(documents: DataFrame) -> DataFrame:
    """Base phones and emails in forms that only the wide generators find: pick, text (the form in
    its context) and span."""
    value = F.col("found.value")
    national = F.regexp_replace(value, r"^\+(?:[0-9]{1,3}(?:[\x20.-]+|(?=\())|[0-9]{2})", "")
    dashed = F.regexp_replace(F.regexp_replace(national, "[()]", ""), r"[\x20.]+", "-")
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    forms = F.when(F.col("found.kind") == "phone", F.array(national, dashed)).otherwise(F.array(
        F.concat(name, F.lit(" [at] "), F.replace(host, F.lit("."), F.lit(" [dot] "))),
        F.concat(name, F.lit("(at)"), host)))
    before = _before(F.col("text"), F.col("found"))
    return (documents.select("pick", "text", F.explode("base").alias("found"))
            .where(F.col("found.kind").isin("phone", "email"))
            .select("pick", "found", before.alias("before"), F.explode(forms).alias("form"),
                    F.expr("substring(text, found.end + 1, 2)").alias("after"))
            .where(F.col("form").rlike(f"^(?:{_NUMBER}|{_SPELT})$"))
            .select("pick", F.concat("before", "form", "after").alias("text"), F.struct(
                F.length("before").alias("start"), F.col("found.order").alias("order"),
                (F.length("before") + F.length("form")).alias("end"), F.col("found.kind").alias("kind"),
                F.col("form").alias("value")).alias("span")))


def _features(text: Column, span: Column) -> list[Column]:
    """Format and context of a proposal, as numbers."""
    value = span["value"]
    before = _before(text, span)
    after = F.substring(text, span["end"] + 1, F.lit(2))
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    return [c.cast("double") for c in (
        F.length(_digits(value)), F.length(value), count("[()]"), count("-"), count(r"\."), count(" "),
        flag(F.call_function("luhn_check", _digits(value))), flag(value.rlike("[A-Za-z]")), flag(before.rlike(r"\+[0-9 ]{0,5}$")),
        flag(before.rlike(_NAMED)), flag(value.rlike(_PHONE_FORM)), flag(value.rlike(_ADDRESS_FORM)),
        flag(before.rlike(r"[=#:/_-] ?$")), flag(after.rlike("^[.,;]? ?$|^[.,;]? ")))]


def _inside(span: Column, others: str) -> Column:
    return F.exists(others, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


def _tree(node, features: list[Column]) -> Column:
    """A regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features))
            .otherwise(_tree(node.rightChild(), features)))


def examples(documents: DataFrame) -> DataFrame:
    """What the trees learn from, of all distinct texts: ``half`` of the documents, label and features."""
    chosen = (documents.where(F.col("text").rlike(r"[0-9]{3}|@|[\[(]at[\])]"))
              .select(F.xxhash64("text").alias("pick"), "text").distinct())
    found = _with_spans(chosen)
    text, span = F.col("text"), F.col("span")
    proposed = (found.select("pick", "text", "base", F.explode("proposed").alias("span"))
                .withColumn("label", _inside(span, "base").cast("double"))
                .where((F.col("label") == 1) | ~_telling(text, span)))
    spans = (proposed.select("pick", "text", "span", "label")
             .unionByName(_rewritten(found).withColumn("label", F.lit(1.0))))
    return spans.select(F.pmod("pick", F.lit(2)).alias("half"), "label",
                        *[f.alias(f"f{i}") for i, f in enumerate(_features(text, span))])


def train(documents: DataFrame):
    """A function (text, span) -> Column that says whether to add a proposal."""
    rows = staged(examples(documents), "personal-examples")
    names = [c for c in rows.columns if c not in ("half", "label")]
    if rows.select("half", "label").distinct().count() < 4:
        return _telling
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    models = [GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, maxBins=32).fit(vectors.where(F.col("half") == half))
              for half in (0, 1)]

    def rating(model, features: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, [
            F.lit(float(weight)) * _tree(tree._java_obj.rootNode(), features)
            for tree, weight in zip(model.trees, model.treeWeights)])

    features = [F.col(n) for n in names]
    unseen = F.when(F.col("half") == 0, rating(models[1], features)).otherwise(rating(models[0], features))
    # Rounded ratings are some thousand at most, however many examples there are.
    rated = (rows.groupBy(F.round(unseen, 3).alias("rating"))
             .agg(F.sum("label").alias("hits"), F.count("*").alias("all")).orderBy(F.desc("rating")).collect())
    hits = total = 0
    threshold = None
    for r in rated:
        hits, total = hits + r["hits"], total + r["all"]
        if hits >= PRECISION * total and r["rating"] > 0:
            threshold = r["rating"]
    if threshold is None:
        return _telling

    def accept(text: Column, span: Column) -> Column:
        # As the element of a list, the features are computed once and not at every node of the trees.
        ratings = F.transform(F.array(F.array(*_features(text, span))), lambda found: sum(
            rating(model, [found[i] for i in range(len(names))]) for model in models) / len(models))
        return ratings[0] >= threshold - 0.0005

    return accept


def personal_spans(documents: DataFrame) -> DataFrame:
    """doc_id, ``base`` (the spans of the fixed patterns) and ``spans`` (those and the added ones)."""
    accept = train(documents)
    rows = _with_spans(documents.select("doc_id", "text"))
    added = F.filter("proposed", lambda s: ~_inside(s, "base") & accept(F.col("text"), s))
    # Most documents have no proposal that could be added.
    return (rows.withColumn("proposed", F.filter("proposed", lambda s: ~_inside(s, "base")))
            .withColumn("spans", F.when(F.size("proposed") > 0, F.array_sort(F.concat("base", added)))
                        .otherwise(F.col("base")))
            .select("doc_id", "base", "spans"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base spans, and all spans."""
    found = personal_spans(read_table(spark, root, "documents"))
    return found.select("doc_id", *[_count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
