"""Personal data in texts: known forms, and identifiers found by the labels in front of them.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed forms. They are the
seeds of a bootstrap: the labels that stand before them ("phone:", "contact #") are patterns,
a pattern is trusted by the share of known identifiers behind it, other identifiers behind
trusted patterns become known in turn, and so on over the whole corpus. Everything is made of
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import new_name, read, stored, text_id

# Possessive loops and starts at the edge of a run keep long runs from being tried again and
# again; they change no match of the plain forms.
_LOCAL = "A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=(?:[0-9][ -]?){11}[0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What else may be an identifier: a run of letters, digits and hyphens with five digits or more.
IDENTIFIER = r"(?<![A-Za-z0-9-])(?=(?:[A-Za-z-]*+[0-9]){5})[A-Za-z0-9-]++"
#: A label: a word and a colon, equals sign or number sign, next to what follows.
LABEL = r"(?<!\p{L})(\p{L}++)\s?[:=#]\s{0,2}$"
#: A pattern needs so many distinct known identifiers, and such a share of all behind it.
LEAST_KNOWN = 3
LEAST_SHARE = 0.5

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _with_matches(docs: DataFrame, text: str, forms: dict[str, str]) -> DataFrame:
    """docs with a column for each form: start, rank, end, kind, value and label of its matches,
    leftmost first and without overlaps. Places follow from the lengths of the matches and of
    the texts between them."""
    nothing = F.array().cast("array<string>")
    found = {f"_found_{k}": F.coalesce(F.regexp_extract_all(text, F.lit(form), F.lit(0)), nothing) for k, form in forms.items()}
    gaps = {f"_gaps_{k}": F.when(F.size(f"_found_{k}") > 0, F.split(text, form, -1)).otherwise(nothing) for k, form in forms.items()}

    def ends(kind: str) -> Column:
        values = F.col(f"_found_{kind}")
        before = F.slice(f"_gaps_{kind}", 1, F.size(values))
        sizes = F.zip_with(values, before, lambda value, gap: F.length(value) + F.length(gap))
        return F.aggregate(
            sizes, F.array(F.lit(0)), lambda ends, size: F.concat(ends, F.array(F.get(ends, F.size(ends) - 1) + size))
        )

    def spans(rank: int, kind: str) -> Column:
        def span(value: Column, k: Column) -> Column:
            end = F.get(f"_ends_{kind}", k + 1)
            before = F.get(f"_gaps_{kind}", k)
            return F.struct(
                (end - F.length(value)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                F.lit(kind).alias("kind"), value.alias("value"),
                F.lower(F.trim(F.regexp_extract(before, LABEL, 1))).alias("label"),
            )

        return F.filter(F.transform(f"_found_{kind}", span), lambda s: _valid(kind, s.value))

    out = docs.withColumns(found).withColumns(gaps).withColumns({f"_ends_{k}": ends(k) for k in forms})
    out = out.withColumns({f"_spans_{k}": spans(rank, k) for rank, k in enumerate(forms)})
    return out.drop(*found, *gaps, *[f"_ends_{k}" for k in forms])


def _bootstrapped(mentions: DataFrame) -> DataFrame:
    """The values among the mentions (label, value, known) that trusted labels make known."""
    edges = stored(mentions.filter("label != ''").groupBy("label", "value").agg(F.max("known").alias("known")))
    learned = None
    while True:  # each turn makes more values known, or is the last
        trusted = edges.groupBy("label").agg(F.count_if("known").alias("n"), F.count("*").alias("all"))
        trusted = stored(trusted.filter((F.col("n") >= LEAST_KNOWN) & (F.col("n") >= LEAST_SHARE * F.col("all"))).select("label"))
        new = stored(edges.filter("not known").join(trusted, "label").select("value").distinct())
        learned = new if learned is None else learned.union(new)
        if new.isEmpty():
            break
        edges = stored(
            edges.join(new.withColumn("new", F.lit(True)), "value", "left")
            .select("label", "value", (F.col("known") | F.col("new").isNotNull()).alias("known"))
        )
    return learned


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with spans instead of its text: start, end (in code points, end exclusive), kind and
    value of all personal data, by start and then in the order of the kinds.

    A null or empty text has none. Data of known form is found by its form alone; the kind
    "identifier" is for what the labels add, which never overlaps the former. A column of docs
    named spans is replaced. Only the findings are shuffled, not the texts.
    """
    key = new_name(docs, "_id")
    base = [f"_spans_{k}" for k in FORMS]
    rows = _with_matches(docs, text, FORMS | {"identifier": IDENTIFIER})
    rows = rows.withColumn("_known", F.array_sort(F.concat(*base)))
    free = F.filter("_spans_identifier", lambda s: ~F.exists("_known", lambda b: (b.start < s.end) & (s.start < b.end)))
    rows = stored(rows.withColumns({key: text_id(text), "_other": free}).drop(text, "spans", *base, "_spans_identifier"))

    def exploded(column: str, known: bool) -> DataFrame:
        return rows.select(key, F.explode(column).alias("s")).select(key, "s.*", F.lit(known).alias("known"))

    found = _bootstrapped(exploded("_known", True).union(exploded("_other", False)).select("label", "value", "known"))
    added = stored(
        exploded("_other", False).join(found.distinct(), "value")
        .groupBy(key).agg(F.collect_set(F.struct("start", "rank", "end", "kind", "value", "label")).alias("_added"))
    )
    spans = F.array_sort(F.concat("_known", F.coalesce("_added", F.slice("_known", 1, 0))))
    return rows.join(added, key, "left").withColumn("spans", spans).drop(key, "_known", "_other", "_added")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the personal data of each known form, a digest of it, and all spans."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *map(count, FORMS),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*FORMS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
