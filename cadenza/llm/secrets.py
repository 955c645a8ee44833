"""Finds credentials in text, with a random forest that sorts out false positives.

A pattern takes every longer run of key-like characters that holds a digit, whatever
begins like a known kind of key, and any value after a secret's name. Most of these are
harmless: numbers, addresses, versions, checksums, file names, plain words. A random forest, trained on labelled findings, decides by the length of the run, its
character transitions, how much of it dictionary words cover, whether it lies in a
path, and the words before it.

The forest is fitted by Spark's own library and applied as a SQL expression, so
scanning uses built-in functions only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_KEY_PREFIX = (
    r"(?:A[KS]IA|gh[pousr]_|github_pat_|glpat-|[prs]k_(?:live|test)_|sk-|xox[abeoprs]-|AIza|npm_|hf_|SG\.|eyJ)"
)
_NAME = (
    r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|bearer|authorization|credentials?|(?:api|access|private)[_ -]?key)"
    r"(?i:[_-]?key|[_-]?v?[0-9]{1,2})?"
)
#: What may stand between a secret's name and its value; \x27 is a single quote.
_GAP = r"\s\x22\x27`:=>("
#: A value after a secret's name: up to the closing quote, or else unbroken. The first two conditions only save time.
_NAMED = (
    rf"(?<=[{_GAP}])(?=[^{_GAP}])(?<={_NAME}[{_GAP}]{{1,6}})"
    r"(?:(?<=\x22)[^\x22\r\n]{4,200}(?=\x22)|(?<=\x27)[^\x27\r\n]{4,200}(?=\x27)|(?<=`)[^`\r\n]{4,200}(?=`)"
    r"|[^\s\x22\x27`<>]{3,}[^\s\x22\x27`<>.,;:)])"
)
CANDIDATE = (
    rf"{_NAMED}|(?<![A-Za-z0-9]){_KEY_PREFIX}[A-Za-z0-9_+/.-]{{12,}}={{0,2}}"
    r"|(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*[0-9])[A-Za-z0-9_+/.-]{8,}={0,2}"
)
#: Characters before a candidate that count as its neighbourhood.
REACH = 32
REDACTED = "[SECRET]"
#: Set around each candidate to cut the text at both its ends: a control character that texts hardly ever hold.
_MARK = r"\u0002"

_WORDS = (
    "account|address|admin|archive|build|change|environ|getenv|null|none|optional|process|required|string|undefined|value|client|code|commit|config|data|date|default|demo|document|download|"
    "dummy|email|error|example|file|first|group|here|home|image|index|insert|item|last|library|local|mail|main|"
    "march|model|name|number|order|page|part|password|path|phone|photo|placeholder|private|product|public|release|"
    "report|sample|secret|section|server|service|source|static|system|table|test|text|token|update|upload|user|"
    "version|video|window|your"
)
_SECRET_NAMES = r"(pass(word|wd|phrase)?|pwd|secret|token|bearer|authorization|credentials?|(api|access|private)[_ -]?key)"
_HARMLESS_NAMES = (
    r"(commit|revision|sha-?[0-9]*|md5|checksum|digest|etag|uuid|guid|isbn|doi|version|build|order|invoice|ticket|"
    r"phone|tel|fax|card|iban|id)"
)

#: Numbers taken from a candidate ``c`` and the text ``b`` right before it, in SQL.
FEATURES = {
    "length": "length(c)",
    "digits": "regexp_count(c, '[0-9]') / length(c)",
    "capitals": "regexp_count(c, '[A-Z]') / length(c)",
    "transitions": "regexp_count(c, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])') / length(c)",
    "consonants": "regexp_count(lower(c), '[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])') / length(c)",
    "different": "size(array_distinct(split(c, ''))) / length(c)",
    "dictionary": f"1 - length(regexp_replace(lower(c), '{_WORDS}', '')) / length(c)",
    "path": "regexp_count(c, '[/.]') + if(rlike(b, '[@:/]$'), 1, 0)",
    "separators": "regexp_count(c, '[-_]')",
    "symbols": "regexp_count(c, '[^A-Za-z0-9_+/.-]') / length(c)",
    "code": "if(rlike(c, '[(){}<>]|[$][A-Za-z]+$'), 1, 0)",
    "known_key": f"if(rlike(c, r'^{_KEY_PREFIX}'), 1, 0)",
    "named_secret": f"if(rlike(lower(b), '{_SECRET_NAMES}[^a-z0-9]{{0,6}}$'), 1, 0)",
    "named_harmless": f"if(rlike(lower(b), '(^|[^a-z]){_HARMLESS_NAMES}[^a-z0-9]{{0,6}}$'), 1, 0)",
    "assigned": "if(rlike(lower(b), '[=:] ?[^a-z0-9 ]?$'), 1, 0)",
    "adjacent": "if(rlike(b, '[^A-Za-z0-9 ]$'), 1, 0)",
}


def made_up_findings(spark: SparkSession, rows: int = 6_000) -> DataFrame:
    """Labelled findings with invented credentials and look-alikes: before, candidate and label.

    They stand in for a reviewed list of a team's own findings, which can be passed to ``train`` instead.
    """
    hexed, more = "sha2(cast(id as string), 256)", "sha2(concat('more', id), 256)"
    mixed = f"translate(base64(unhex(concat({hexed}, {more}))), '+/=', 'xyz')"
    digits = f"translate({hexed}, 'abcdef', '123456')"
    letters = f"translate({mixed}, '0123456789', 'QwErTyUiOp')"
    symbols = f"translate({mixed}, 'aeiouAEIOU13579', '$!#%^&*@~?$!#%^')"

    def one_of(words: str, step: int = 1) -> str:
        names = words.split()
        return f"element_at(array({', '.join(map(repr, names))}), cast(1 + pmod(xxhash64(id, {step}), {len(names)}) as int))"

    nouns = "horse battery purple monkey silver dragon winter castle orange tiger river summer"
    plain = "garden always protected reset manager society agent must should between about with that and from because"
    phrase = [one_of(nouns, k) for k in (1, 2, 3)]
    kinds = [  # text before, candidate, label
        ("'the '", f"concat('AKIA', upper(left({mixed}, 16)))", 1),
        ("'over '", f"concat('ghp_', left({mixed}, 36))", 1),
        ("'key: '", f"concat('sk_live_', left({mixed}, 24))", 1),
        ("'token = \"'", f"left({hexed}, 40)", 1),
        ("'password='", f"left({hexed}, 18)", 1),
        ("'secret: '", f"left({mixed}, 12 + id % 30)", 1),
        ("'Authorization: Bearer '", f"left({mixed}, 60)", 1),
        ("'api_key=\"'", f"left({hexed}, 32)", 1),
        ("'and '", f"left({mixed}, 40)", 1),
        ("'commit '", f"left({hexed}, 40)", 0),
        ("'sha256: '", hexed, 0),
        ("'md5='", f"left({hexed}, 32)", 0),
        ("'id '", f"concat_ws('-', left({hexed}, 8), left({more}, 4), right({more}, 4), right({hexed}, 12))", 0),
        ("'mail '", "concat('user', id % 100, '.name')", 0),
        ("'anna.'", "concat(id % 100, '')", 0),
        ("'name@'", "concat('mail', id % 10, '.example.com')", 0),
        ("'see https://'", "concat('www.example.com/page/', id, '/index.html')", 0),
        ("'in '", "concat('/usr/local/lib/data_', id, '.txt')", 0),
        ("'call +1 (555) '", f"concat(left({digits}, 3), '-', right({digits}, 4))", 0),
        ("'number '", f"left({digits}, 8 + id % 12)", 0),
        ("'of '", f"left({digits}, 16)", 0),
        ("'on '", "cast(date_add(date '2001-01-01', cast(id % 9000 as int)) as string)", 0),
        ("'version '", "concat(id % 9, '.', id % 23, '.', id % 7, '-release')", 0),
        ("'password='", "concat('changeme', 100 + id % 900)", 0),
        ("'token = \"'", "concat('your_token_here_', id % 10)", 0),
        ("'order '", f"concat('2024-', left({digits}, 7))", 0),
        ("'the '", "concat('section-', id % 50, '-of-the-report')", 0),
        ("'the '", f"concat('AKIA', upper(left({letters}, 16)))", 1),
        ("'over '", f"concat('ghp_', left({letters}, 36))", 1),
        ("'and '", f"concat('sk_live_', left({letters}, 24))", 1),
        ("'secret: '", f"left({letters}, 10 + id % 30)", 1),
        ("'Bearer '", f"left({letters}, 20 + id % 30)", 1),
        ("'DB_PASSWORD=\"'", f"left({symbols}, 8 + id % 12)", 1),
        ("'password: '", f"left({symbols}, 8 + id % 12)", 1),
        ("'password='", f"replace(initcap(concat_ws(' ', {', '.join(phrase)})), ' ', '')", 1),
        ("'password: '", f"replace(initcap(concat_ws(' ', {', '.join(phrase)})), ' ', '')", 1),
        ("'password='", f"left(concat({phrase[0]}, {phrase[1]}), cast(7 + id % 9 as int))", 1),
        ("'password\": \"'", f"concat_ws(' ', {', '.join(phrase)})", 1),
        ("'the secret '", one_of(plain), 0),
        ("'a password '", one_of(plain), 0),
        ("'token '", one_of(plain), 0),
        ("'the secret: '", one_of(plain), 0),
        ("'password: '", one_of("required string optional value None"), 0),
        ("'token='", one_of("null undefined None string value token"), 0),
        ("'password = '", one_of("os.getenv( getpass( config.get( input( request.form( os.environ["), 0),
        ("'secret: '", one_of("process.env.SECRET config.secret self.secret settings.token"), 0),
        ("'password=\"'", one_of("${PASSWORD} $PASSWORD {password} {{token}} <password>"), 0),
        ("'password=\"'", "'your password here'", 0),
    ]
    n = len(kinds)
    cases = spark.range(rows).selectExpr(
        "case " + " ".join(f"when id % {n} = {i} then named_struct('before', {b}, 'candidate', {c}, 'label', {y})" for i, (b, c, y) in enumerate(kinds)) + " end as f"
    )
    return cases.select("f.*")


def _tree(lines: Iterator[str]) -> str:
    """One tree of a forest's description as nested SQL conditions."""
    line = next(lines).strip()
    if found := re.match(r"Predict: (\S+)", line):
        return found[1] + "D"
    feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree(lines)
    next(lines)  # Else
    return f"if(f.f{feature} <= {bound}D, {left}, {_tree(lines)})"


def train(findings: DataFrame, trees: int = 15, depth: int = 7, max_findings: int = 100_000, seed: int = 1) -> str:
    """Fit the forest on columns before, candidate and label; returns it as SQL over features ``f``.

    The expression is the share of trees that take a candidate for a secret. Findings with a null label or
    candidate are left out, and at most ``max_findings`` are used.
    """
    usable = findings.where("candidate != '' and label in (0, 1)").limit(max_findings)
    named = usable.selectExpr("coalesce(before, '') as b", "candidate as c", "cast(label as double) as label")
    numbers = named.selectExpr("label", *(f"cast({sql} as double) as f{i}" for i, sql in enumerate(FEATURES.values())))
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(len(FEATURES))], outputCol="features").transform(numbers)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors.select("label", "features"))
    described = re.split(r"\n  Tree \d+.*\n", forest.toDebugString.rstrip())[1:]
    return "(" + " + ".join(_tree(iter(t.splitlines())) for t in described) + f") / {trees}"


def scan(column: str, forest: str) -> Column:
    """All candidates in a text column, as an array of structs: before, candidate and score.

    ``before`` is the text since the last candidate. The last entry has the text after all
    candidates and nothing else, so the entries hold the whole text. A null text counts as
    empty. A candidate is a secret if its score is at least 0.5.

    Candidates are searched once and marked. Only a text that holds the mark itself is searched twice,
    for the candidates and for what lies between them.
    """
    text = f"coalesce(`{column}`, '')"
    parts = f"split(regexp_replace({text}, r'{CANDIDATE}', '{_MARK}$0{_MARK}'), '{_MARK}', -1)"
    numbers = ", ".join(f"'f{i}', cast({sql} as double)" for i, sql in enumerate(FEATURES.values()))
    return F.expr(
        f"""transform(
            if(contains({text}, '{_MARK}'),
                array(struct(split({text}, r'{CANDIDATE}', -1) as before, regexp_extract_all({text}, r'{CANDIDATE}', 0) as found)),
                transform(array({parts}), p -> struct(filter(p, (x, i) -> i % 2 = 0) as before, filter(p, (x, i) -> i % 2 = 1) as found))),
            s -> cast(arrays_zip(s.before, s.found, transform(
                zip_with(transform(s.before, x -> right(x, {REACH})), s.found, (b, c) -> if(c is null, null, named_struct({numbers}))),
                f -> if(f is null, null, {forest})))
                as array<struct<before: string, candidate: string, score: double>>)
        )[0]"""
    )


def redacted(scanned: Column) -> Column:
    """The text of a scanned column with each secret replaced."""
    kept = F.transform(
        scanned,
        lambda x: F.concat(x["before"], F.when(x["score"] >= 0.5, REDACTED).otherwise(F.coalesce(x["candidate"], F.lit("")))),
    )
    return F.array_join(kept, "")


def found(scanned: Column) -> Column:
    """The secrets of a scanned column: start and end (in characters, end exclusive), and score."""
    none = F.array().cast("array<struct<start:int,end:int,score:double>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["candidate"]), F.lit(0))
        own = F.array(F.struct(start.alias("start"), end.alias("end"), x["score"].alias("score")))
        secrets = F.when(x["score"] >= 0.5, F.concat(state["secrets"], own)).otherwise(state["secrets"])
        return F.struct(end.alias("at"), secrets.alias("secrets"))

    start = F.struct(F.lit(0).alias("at"), none.alias("secrets"))
    return F.aggregate(scanned, start, step, lambda s: s["secrets"])
