"""Personal data and secrets in texts, by rules and by a classifier that needs no labelled examples.

Electronic mail and network addresses, card numbers and international phone numbers have formats that can be checked. Other
long numbers, also in groups, key-like strings and values after words like password can't: for those, labelers look at the shape, at words of known lists nearby and at
the way the string is set in its text, and each votes for, against, or not at all. Expectation-maximisation over the counts of vote
patterns estimates how far each labeler can be relied on and how likely each pattern is personal. With these as
soft labels a naive Bayes classifier over features of the string is trained, which decides on every candidate.

Everything is done with DataFrame functions. The driver sees counts of vote and feature patterns, a few thousand at most.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from smolt.llm.words import documents

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "number")

# Matches start where a run of their characters does, or where the last match ended, so long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: A space or hyphen between two digits is marked first, so that a card number is a run of digits and marks.
CARD_GAP, CARD_MARK, CARD = r"(?<=[0-9])[\x20-](?=[0-9])", "\x01", "[0-9][0-9\x01]++"

#: Strings the labelers look at: key-like ones with a digit, numbers of seven characters or more, numbers in groups with
#: spaces or brackets, account numbers that start with a country, and values after a key word.
SECRET = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+"
NUMBER = r"(?<![A-Za-z0-9.,+-])[0-9][0-9().-]{5,}+(?![A-Za-z@])"
KEY_WORDS = (
    "account|api|auth|bearer|call|card|credential|fax|iban|id|key|login|mobile|passport|password|passwd|phone|pin|pwd|"
    "secret|session|ssn|tel|token"
)
GROUPS = (
    r"(?<![A-Za-z0-9.,+-])(?<![0-9]\x20)(?:\([0-9]{1,5}\)[\x20\xA0./-]?)?[0-9]{1,8}+"
    r"(?:(?:[\x20\xA0./-]?\([0-9]{1,5}\)[\x20\xA0./-]?|[\x20\xA0./-])[0-9]{1,8}+){0,12}+(?![A-Za-z0-9@:]|\x20[0-9])"
)
#: The site and path of a web address. Long paths look like keys, but name public pages; values after its ? are looked at.
ADDRESS = r"(?<=://)[^\s?#<>\x22\x27]++"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: What stands before a value: a key word and a sign, or a key word alone if the value has a digit.
LEAD = (
    rf"(?<![A-Za-z0-9])(?i:{KEY_WORDS})(?:[\x20_-](?i:code|id|is|key|no|number|word))?+"
    r"(?:[\x22\x27]?\s?[:=#]\s?[\x22\x27]?|\s(?=[^\s0-9]*+[0-9]))"
)
VALUE = r"[^\s\x22\x27<>,;()]{3,}[^\s\x22\x27<>,;().!?:]"
PLAIN_WORDS = "amount|chapter|edition|figure|isbn|issue|items|page|population|price|section|table|total|version|volume|year"

#: Votes on `x`, a struct of match, before (the 24 characters in front) and after (the next one): 1 for, -1 against, 0 none.
LABELERS = {
    "shape": r"""case when x.match rlike '^[0-9a-fA-F]{32,}$' then 1
        when x.match rlike r'^\p{L}\p{Ll}*$' or x.match rlike r'^[0-9]{1,3}(?:[\x20\xA0.][0-9]{3})+$' then -1
        when x.match rlike r'^(?:[A-Z]{1,3}[0-9]{6,9}$|\([0-9]{2,5}\)|0[0-9]{1,4}[\x20/-]|[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{4}$)' then 1
        when length(regexp_replace(x.match, '[^0-9]', '')) between 13 and 19 then 1 when x.match rlike '^[0-9.]{1,9}$' then -1 else 0 end""",
    "mixture": r"""case when x.match rlike '(?:[0-9].*){3}' and x.match rlike '(?:[A-Za-z].*){3}' then 1
        when x.match rlike r'^(?:[0-9.]+|\p{L}+)$' then -1 else 0 end""",
    "key_words": rf"""case when lower(x.before) rlike r'\b(?:{KEY_WORDS})\b' then 1
        when lower(x.before) rlike r'\b(?:{PLAIN_WORDS})\b' then -1 else 0 end""",
    "setting": rf"""case when x.before rlike r'[=:#]\s*[\x22\x27]?$' then 1 when lower(x.before) rlike r'\b(?:{KEY_WORDS})\s$' then 0
        when x.before rlike r'\p{{L}}[,;]?\s$' and x.after rlike r'^[\s.,]?$' then -1 else 0 end""",
}
#: What the classifier knows of a candidate.
FEATURES = {
    "length": "cast(least(floor(length(x.match) / 4), 12) as string)",
    "letters": r"case when x.match rlike r'^\p{L}+$' then 'all' when x.match rlike r'\p{L}' then 'some' else 'none' end",
    "marks": "string(x.match rlike '[^A-Za-z0-9]')",
    "groups": r"string(x.match rlike r'[\x20\xA0()]')",
    "key_word": rf"string(lower(x.before) rlike r'\b(?:{KEY_WORDS})\b')",
    "before": r"""case when x.before rlike r'[\x22\x27]$' then 'quote' when x.before rlike r'[=:#]\s*$' then 'sign' else 'other' end""",
}
ROUNDS = 50


def sql_text(value: str) -> str:
    """A pattern without single quotes as a literal for SQL expressions."""
    return "r'" + value + "'"


SPAN = "struct<kind:string,start:int,stop:int,match:string,before:string,after:string>"
NONE = f"cast(array() as array<{SPAN}>)"
#: Running values are made for this many items at a time, as every value added to an array copies it.
SLICE = 256


def once(value: str, name: str, result: str) -> str:
    """SQL for `result`, in which `name` stands for `value`, computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def running_sums(counts: str) -> str:
    """SQL for the sums of an array of whole numbers up to each of them."""
    slices, own = f"sequence(0, (size({counts}) - 1) div {SLICE})", f"slice({counts}, {SLICE} * k + 1, {SLICE})"
    before = f"aggregate({slices}, array(0), (sums, k) -> sums || array(sums[k] + aggregate({own}, 0, (a, b) -> a + b)))"
    sums = f"aggregate({own}, array(before[k]), (sums, n) -> sums || array(sums[size(sums) - 1] + n))"
    return once(before, "before", f"flatten(transform({slices}, k -> slice({sums}, 2, {SLICE})))")


def spans(text: str, pattern: str, kind: str) -> str:
    """SQL for the matches of a pattern in a column as (kind, start, stop, match, before, after), by code points."""
    found, gaps = (f"{call}({text}, {sql_text(pattern)}, {last})" for call, last in (("regexp_extract_all", 0), ("split", -1)))
    span = f"""named_struct('kind', '{kind}', 'start', stops[i] - length(m), 'stop', stops[i], 'match', m, 'before', right(p.g[i], 24),
        'after', left(if(p.g[i + 1] = '' and i + 1 < size(p.m), get(p.m, i + 1), p.g[i + 1]), 1))"""
    # Matches and the text between them, by turns, give every match's place.
    stops = once("transform(p.m, (m, i) -> length(p.g[i]) + length(m))", "lengths", running_sums("lengths"))
    whole = f"if(size(p.m) = 0, {NONE}, {once(stops, 'stops', f'transform(p.m, (m, i) -> {span})')})"
    return once(f"named_struct('m', {found}, 'g', {gaps})", "p", whole)


def last_before(spans: str, place: str) -> str:
    """SQL for the stop of the last of `spans` that starts before `place`, 0 if none does, by binary search.

    The spans are in order and don't overlap.
    """
    step = "at + shiftleft(1, i)"
    found = f"""aggregate(sequence(int(log2(size({spans}))), 0, -1), 0,
        (at, i) -> if(coalesce(get({spans}, {step} - 1).start < {place}, false), {step}, at))"""
    return f"if(size({spans}) = 0, 0, coalesce(get({spans}, {found} - 1).stop, 0))"


def beside(spans: str, others: tuple[str, ...], place: str, test: str) -> str:
    """SQL for the spans `x` for which `test` holds for the stop of the last span before `place` in each list of `others`.

    The lists are named once in all: Spark would repeat their SQL for every mention.
    """
    lists = ", ".join(f"'l{i}', {other}" for i, other in enumerate(others))
    tests = " and ".join(f"{last_before(f'o.l{i}', place)} {test}" for i in range(len(others)))
    return once(f"named_struct({lists})", "o", f"filter({spans}, x -> {tests})")


def apart(spans: str, *others: str) -> str:
    """SQL for those of `spans` that overlap none of the lists `others`."""
    return beside(spans, others, "x.stop", "<= x.start")


LUHN = """aggregate(sequence(1, length(d)), 0, (s, i) -> s + case when i % 2 = 1 then int(substring(d, -i, 1))
    else int(substring(d, -i, 1)) * 2 - if(int(substring(d, -i, 1)) > 4, 9, 0) end) % 10 = 0"""


def with_spans(docs: DataFrame) -> DataFrame:
    """`docs` with `_base`, the spans whose format is checked, and `_others`, candidates that overlap none of them."""
    digits = r"regexp_replace(x.match, '[^0-9]', '')"
    base = [f"_{kind}" for kind in BASE_KINDS]
    found = docs.withColumn("_text", F.coalesce("text", F.lit(""))).selectExpr(
        "*",
        f"if(contains(_text, '@'), {spans('_text', EMAIL, 'email')}, {NONE}) _email",
        f"if(contains(_text, '://'), {spans('_text', ADDRESS, 'address')}, {NONE}) _address",
        "_text rlike '[0-9]' _digits",
    ).selectExpr(
        "*",
        f"if(_digits, filter({spans('_text', IP, 'ip')}, x -> x.match rlike {sql_text(IP_PARTS)}), {NONE}) _ip",
        f"if(_digits, filter({spans('_text', PHONE, 'phone')}, x -> length({digits}) between 9 and 15), {NONE}) _phone",
        f"if(_digits, regexp_replace(translate(_text, '{CARD_MARK}', 'x'), {sql_text(CARD_GAP)}, '{CARD_MARK}'), '') _marked",
    ).selectExpr(
        "*",
        f"""if(_digits, filter(filter({spans('_marked', CARD, 'card')}, x -> length({digits}) between 13 and 19),
            x -> exists(array({digits}), d -> {LUHN})), {NONE}) _card""",
    )
    found = found.withColumn("_base", F.concat(*base))
    groups = f"filter({spans('_text', GROUPS, 'number')}, x -> x.match rlike r'[\\x20\\xA0(/]' and length({digits}) between 7 and 19)"
    lead = f"regexp_extract(x.match, {sql_text('^' + LEAD)}, 0)"
    # The span of a value starts after its lead, which counts as text before it.
    values = f"""transform({spans('_text', LEAD + VALUE, 'secret')}, x -> named_struct('kind', x.kind, 'start', x.start + length({lead}),
        'stop', x.stop, 'match', substring(x.match, length({lead}) + 1), 'before', right(x.before || {lead}, 24), 'after', x.after))"""
    alike = {
        "_secret": spans("_text", SECRET, "secret"), "_number": spans("_text", NUMBER, "number"), "_groups": groups,
        "_accounts": spans("_text", ACCOUNT, "number"),
    }
    found = found.selectExpr(
        "*", *(f"if(_digits, {apart(sql, *base, '_address')}, {NONE}) {name}" for name, sql in alike.items()),
        f"{apart(values, *base)} _values",
    )
    found = found.withColumn("_groups", F.expr(f"array_sort(_accounts || {apart('_groups', '_accounts')})"))
    found = found.withColumn("_number", F.expr(f"array_sort(_groups || {apart('_number', '_secret', '_groups')})"))
    # A value that is part of another candidate is judged with it.
    whole = beside("_values", ("_secret", "_number"), "x.start + 1", "< x.stop")
    found = found.withColumn("_others", F.expr(f"array_sort(_secret || {whole}) || _number"))
    return found.drop("_text", "_digits", "_marked", "_address", "_values", *alike, *base)


def reliabilities(patterns: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], float]:
    """The chance that each vote pattern is personal, from the patterns' counts.

    Labelers are taken to err independently. The estimate starts from a belief that each is right seven times in ten.
    """
    prior, total = 0.5, sum(patterns.values())
    rates = [{True: {1: 0.6, 0: 0.2, -1: 0.2}, False: {1: 0.2, 0: 0.2, -1: 0.6}} for _ in LABELERS]
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in patterns:
            yes, no = prior, 1 - prior
            for rate, vote in zip(rates, votes):
                yes, no = yes * rate[True][vote], no * rate[False][vote]
            chance[votes] = yes / (yes + no)
        prior = (sum(n * chance[v] for v, n in patterns.items()) + 1) / (total + 2)
        for i, rate in enumerate(rates):
            for personal in (True, False):
                weight = {v: n * (chance[v] if personal else 1 - chance[v]) for v, n in patterns.items()}
                for vote in (1, 0, -1):
                    same = sum(w for v, w in weight.items() if v[i] == vote)
                    rate[personal][vote] = (same + 1) / (sum(weight.values()) + 3)
    return chance


def train(found: DataFrame) -> str:
    """The classifier's verdict on a span `x`, as SQL, learned from the candidates of all rows of `with_spans`."""
    # Without `outer`, Spark would look for all spans a second time, to leave out rows that have none.
    x = found.select(F.explode_outer("_others").alias("x")).where("x is not null")
    columns = [F.expr(sql).alias(name) for name, sql in (LABELERS | {f"is_{k}": v for k, v in FEATURES.items()}).items()]
    rows: list[Row] = x.select(*columns).groupBy(*LABELERS, *(f"is_{k}" for k in FEATURES)).count().collect()
    patterns: dict[tuple[int, ...], float] = defaultdict(float)
    for row in rows:
        patterns[tuple(row[name] for name in LABELERS)] += row["count"]
    if not patterns:
        return "false"
    chance = reliabilities(patterns)
    weights = {personal: {name: defaultdict(float) for name in FEATURES} for personal in (True, False)}
    totals = {True: 0.0, False: 0.0}
    for row in rows:
        yes = chance[tuple(row[name] for name in LABELERS)]
        for personal, share in ((True, yes), (False, 1 - yes)):
            totals[personal] += row["count"] * share
            for name in FEATURES:
                weights[personal][name][row[f"is_{name}"]] += row["count"] * share
    terms = [str(math.log((totals[True] + 1) / (totals[False] + 1)))]
    for name, sql in FEATURES.items():
        values = sorted(set(weights[True][name]) | set(weights[False][name]))
        share = lambda personal, value: (weights[personal][name][value] + 1) / (totals[personal] + len(values) + 1)
        cases = " ".join(f"when '{v}' then {math.log(share(True, v) / share(False, v))}d" for v in values)
        terms.append(f"case {sql} {cases} else 0d end")
    return " + ".join(terms) + " > 0"


def find(docs: DataFrame) -> DataFrame:
    """`docs` with `spans`, an array of (kind, start, stop) of personal data in its column `text`.

    Places are code points, the stop exclusive. Kinds are email, ip, card and phone, whose formats are checked, then secret
    and number, which the classifier trained on `docs` decides on. Spans are in this order of kinds, then by start; those
    of different kinds may overlap among the first four. A null text is empty. All rows and other columns are kept; a column
    `spans` is replaced.
    """
    found = with_spans(docs)
    verdict = train(found)
    both = F.expr(f"transform(_base || filter(_others, x -> {verdict}), x -> named_struct('kind', x.kind, 'start', x.start, 'stop', x.stop))")
    return found.withColumn("spans", both).drop("_base", "_others")


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with the spans of its column `spans` in `text` replaced by their kinds in brackets, and without `spans`.

    Of overlapping spans the first is named, and nothing of the others is left. Null texts stay null.
    """
    order = "(a, b) -> case when a.start < b.start then -1 when a.start > b.start then 1 else b.stop - a.stop end"
    # Places are found by reading from the start of a text, so each slice of spans is cut from a part of its own.
    of_slice = f"""aggregate(part, named_struct('at', s.at, 'parts', cast(array() as array<string>)),
        (t, x) -> named_struct('at', greatest(t.at, x.stop), 'parts', if(x.start < t.at, t.parts,
            t.parts || array(substring(own, t.at - s.at + 1, x.start - t.at), '[' || upper(x.kind) || ']'))))"""
    of_slice = once("substring(text, s.at + 1, greatest(part[size(part) - 1].start - s.at, 0))", "own", of_slice)
    added = once(of_slice, "r", "named_struct('at', r.at, 'parts', s.parts || array(array_join(r.parts, '')))")
    slices = f"transform(sequence(0, (size(p) - 1) div {SLICE}), k -> slice(p, {SLICE} * k + 1, {SLICE}))"
    cut = f"""aggregate({slices}, named_struct('at', 0, 'parts', cast(array() as array<string>)), (s, part) -> {added},
        s -> array_join(s.parts || array(substring(text, s.at + 1)), ''))"""
    cut = once(f"array_sort(spans, {order})", "p", cut)
    return docs.withColumn("text", F.expr(f"if(text is null or size(spans) = 0, text, {cut})")).drop("spans")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a checksum of those whose format is checked."""
    joined = "concat_ws(',', transform({}, x -> x.kind || ':' || x.start || ':' || x.stop))"
    base = f"filter(spans, x -> x.kind in {BASE_KINDS})"
    found = find(documents(spark, sf_dir).select("doc_id", "text"))
    return found.selectExpr(
        "doc_id", *(f"bigint(size(filter(spans, x -> x.kind = '{kind}'))) n_{kind}" for kind in BASE_KINDS),
        f"sha2({joined.format(base)}, 256) base_sha256", f"{joined.format('spans')} spans",
    )
