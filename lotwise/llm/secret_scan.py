"""Secret scanning with a random forest that removes false alarms.

Candidates are values assigned to a credential's name, whatever their length or signs,
passwords in addresses, keys in a provider's own format, and long runs of key characters
with a digit in them.  ``known_kind`` labels those that a format, the name they are
assigned to or their plain form gives away, and these labels stand.  The forest learns
from them and decides on all other candidates, by their length, their character
transitions, how much of them dictionary words cover, the path they were found under and
the words beside them.

The fitted trees become one column expression, so a scan is a single pass over the
texts without a shuffle or a Python process.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch

#: Formats that providers give their keys, by the name of the format.
KEY_FORMATS = {
    "aws": r"A[KS]IA[0-9A-Z]{16}",
    "github": r"gh[pousr]_\w{36,255}+|github_pat_\w{22,255}+",
    "gitlab": r"glpat-[\w-]{20,}+",
    "slack": r"xox[abeoprs]-[\w-]{10,}+",
    "stripe": r"[rs]k_(?:live|test)_\w{16,}+",
    "google": r"AIza[\w-]{35}|ya29\.[\w-]{20,}+|GOCSPX-[\w-]{20,}+",
    "sendgrid": r"SG\.[\w-]{16,}+\.[\w-]{16,}+",
    "jwt": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
    "model": r"sk-[\w-]{32,}+|hf_\w{30,}+",
    "package": r"npm_\w{36}|pypi-[\w-]{50,}+",
    "shop": r"shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}",
    "cloud": r"do[opr]_v1_[0-9a-f]{64}",
    "mail": r"key-[0-9a-f]{32}",
    "webhook": r"hooks\.slack\.com/(?:services|workflows)/[\w/-]{20,}+|hooks\.zapier\.com/hooks/catch/[\w/-]{8,}+"
               r"|discord(?:app)?\.com/api/webhooks/[0-9]+/[\w-]{20,}+|[\w-]*+\.?webhook\.office\.com/[\w/@-]{30,}+",
    "pem": r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----[^-]++-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----",
}
#: Names that hold credentials.
SECRET_NAMES = (r"(?i:passw|passphrase|pwd|secret|token|credential|private|authorization"
                r"|(?:api|access|account|auth|encryption|signing|master)[_-]?key)")
#: A user and password in an address; the value runs up to the last ``@`` before the path.
ADDRESS = r"([A-Za-z][\w+.-]{1,30}+://[^\s/?#:@\"'<>]*+:)([^\s/\"'<>]+)@"
#: A value assigned to a credential's name: in quotes, bare, or as an element's text.  A quoted one
#: of over 4,000 characters holds no white space, as a stray quote may be closed by a far one.
ASSIGNED = (r"(?=[\w-]{3,80}+(?:[\"'`\]\\]{0,3}[ \t]{0,3}[:=]|>))([\w-]{0,60}?" + SECRET_NAMES + r"[\w-]*+)(?:"
            r"([\"'`\]\\]{0,3}[ \t]{0,3}(?::[ \t]?\w{1,30}[ \t]=|=>|:=|={1,3}|:)[ \t]{0,3}(?:(?i:bearer|basic)[ \t])?"
            r"(?:[bfruBFRU@]{1,2}(?=[\"']))?)"
            r"(?:(\\?[\"'`])(?!\3)([^\n]{1,4000}?|\S{4001,}?)(?<!\\)\3"
            r"|((?:[^\s\"'`<>,;&\\]|[,;&](?!\s|\z|[\w.-]{1,40}+[ \t]?[=:]))++))"
            r"|(>)([^<>\n]++)</)")
#: A long run of key characters with a digit, or several joined by dots, and the word before it.
RUN = (r"(?:([A-Za-z_]{2,32}+)([\"'`]?\s?[:=]\s?[\"'`]?|\s[\"'`(]?))?(?<![\w+/@.-])(?=[A-Za-z+/_.-]{0,200}[0-9])"
       r"([\w+/-]{16,}+(?![@.]\w)|(?=[\w.-]{24})[\w-]{5,}+(?:\.[\w-]{5,}+){1,4}+(?![@.]\w))")
CANDIDATE = (r"(?<![A-Za-z0-9])(?:" + ASSIGNED + "|" + ADDRESS + r"|((?=[AadeghknprswxySGD-])(?:"
             + "|".join(KEY_FORMATS.values()) + r"))(?![A-Za-z0-9])|" + RUN + ")")
#: The groups of ``CANDIDATE`` that hold a name, what follows it, the address before a password, and a value.
NAMES, BETWEEN, ADDRESSES, VALUES = (1, 11), (2, 3, 6, 12), (8,), (4, 5, 7, 9, 10, 13)
#: Plain forms: numbers, dates and counters, and words joined by signs.
PLAIN_FORMS = r"^([0-9/_+-]+|([A-Za-z]+[/_+-])+[A-Za-z]*[0-9]{0,4}|[A-Za-z]+[0-9]{1,4})$"
#: What stands in a credential's place without being one: variables, blanks and types.
STAND_INS = (r"(?i)^(\W{1,3}|\$?\{.*\}|\$\w+|\$\(.*\)|<.*>|\[.*\]|%\(?\w*\)?s|%\w+%|x{3,}|\*{3,}|none|null|nil|true|false"
             r"|undefined|str|string|bytes|text|required|optional|password|passwd|secret|token|your[_ -].*)$")
#: Code that reads a value from elsewhere.
READS = r"^[A-Za-z_][\w.]*[(\[]"
TEST_PATHS = r"(?i)(test|example|sample|mock|fixture|doc)"
#: Letters of a word inside a value: ``accessToken`` and ``access_token`` hold two.
WORD_PARTS = r"\p{Lu}?\p{Ll}{2,}|\p{Lu}{3,}"
#: Words of the dictionary: those that most documents hold.
DICTIONARY_SIZE = 1_000
#: Labelled findings of each label and form that the forest learns from at most, about.
SAMPLE = 2_000
TREES, DEPTH = 15, 5
REDACTED = "[SECRET]"


def _share(value: Column, pattern: str) -> Column:
    """Which part of the value the matches of a pattern cover."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def dictionary(docs: DataFrame, text_col: str = "text") -> str:
    """The words of three letters and more that most texts hold, in lower case, joined by commas.

    Ties go to the first in the alphabet.
    """
    own = F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}]+"))
    return ",".join(r["word"] for r in docs.select(F.explode(own).alias("word"))
                    .where("length(word) between 3 and 30")
                    .groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_SIZE).collect())


def _features(value: Column, name: Column, path: Column, words: str) -> Column:
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"))
    is_word = lambda w: F.find_in_set(F.lower(w), F.lit(words)) > 0
    known = F.filter(F.regexp_extract_all(value, F.lit(WORD_PARTS), F.lit(0)), is_word)
    return F.array(*(F.coalesce(f.cast("double"), F.lit(0.0)) for f in (
        F.length(value),
        changes / F.length(value),
        F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        _share(value, r"[0-9]"), _share(value, r"[A-Z]"), _share(value, r"[^0-9a-fA-F]"),
        _share(value, r"[aeiouAEIOU][b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]"),
        F.length(F.array_join(known, "")) / F.length(value),
        path.rlike(TEST_PATHS), is_word(name))))


def form_of(value: Column, name: Column, between: Column, address: Column) -> Column:
    """How a value was found: by the name of its key format, in an address, assigned, or as a bare run."""
    form = F.when(address != "", "address")
    for format_name, pattern in KEY_FORMATS.items():
        form = form.when(value.rlike(f"^(?:{pattern})$"), format_name)
    return form.when(name.rlike(SECRET_NAMES) & between.rlike("[:=>]"), "assigned").otherwise("bare")


def known_kind(form: Column, value: Column, name: Column, between: Column) -> Column:
    """1 for a sure secret, 0 for a sure false alarm, else null."""
    quoted = between.rlike("[\"'`]$")
    amount = value.rlike("^[0-9.,]{1,9}$") & ~name.rlike("(?i)passw|pwd|secret")
    assigned = (F.when(value.rlike(STAND_INS) | amount | (F.lower(value) == F.lower(name)), 0.0).when(quoted, 1.0)
                .when(value.rlike(READS), 0.0).when(value.rlike("[0-9]") | between.rlike("^[=>]$"), 1.0))
    return (F.when(form == "assigned", assigned)
            .when(form == "address", F.when(value.rlike(STAND_INS), 0.0).otherwise(1.0))
            .when(form != "bare", 1.0).when(value.rlike(PLAIN_FORMS), 0.0))


def findings(text: Column, path: Column, words: str) -> Column:
    """All candidates of a text, as an array of (value, name, before, form, kind, features).

    ``words`` is the dictionary that the features count.
    ``before`` is what the match holds in front of the value.
    """
    def parts(match: Column) -> Column:
        name, between, address, value = (F.concat(*(F.regexp_extract(match, CANDIDATE, i) for i in groups))
                                         for groups in (NAMES, BETWEEN, ADDRESSES, VALUES))
        return F.struct(name.alias("name"), between.alias("between"), address.alias("address"), value.alias("value"))

    def formed(m: Column) -> Column:
        return F.struct(m.alias("m"), form_of(m["value"], m["name"], m["between"], m["address"]).alias("form"))

    def describe(f: Column) -> Column:
        value, name, between = f["m"]["value"], f["m"]["name"], f["m"]["between"]
        return F.struct(value.alias("value"), name.alias("name"),
                        F.concat(name, between, f["m"]["address"]).alias("before"), f["form"].alias("form"),
                        known_kind(f["form"], value, name, between).alias("kind"),
                        _features(value, name, path, words).alias("features"))
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return F.transform(F.transform(F.transform(found, parts), formed), describe)


def _vote(lines: list[str], features: Column) -> Column:
    """The column expression of one printed tree; takes its lines off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    at, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _vote(lines, features)
    lines.pop(0)
    return F.when(features[int(at)] <= float(limit), below).otherwise(_vote(lines, features))


class Forest:
    """Share of trees that call a finding a secret; findings whose kind is known keep it."""

    def __init__(self, labelled: DataFrame, words: str):
        """Fit on (value, form, kind, features), each value once; without both kinds there are no trees.

        ``words`` is the dictionary behind the features.
        """
        self.words = words
        rows = labelled.where("kind is not null").groupBy("kind", "form", "value").agg(
            F.min("features").alias("features"))
        counts = rows.groupBy("kind", "form").count().collect()  # one row for each label and form
        self.trees: list[list[str]] = []
        if len({r.kind for r in counts}) < 2:
            return
        # Each label and form is drawn at its own rate, so that frequent ones don't crowd out the rare.
        drawn = F.lit(False)
        for r in counts:
            part = F.pmod(F.xxhash64("value"), F.lit(1 << 20)) * r["count"] < SAMPLE * (1 << 20)
            drawn = drawn | ((F.col("kind") == r.kind) & (F.col("form") == r.form)
                             & (part if r["count"] > SAMPLE else F.lit(True)))
        model = RandomForestClassifier(labelCol="kind", featuresCol="x", numTrees=TREES, maxDepth=DEPTH, seed=11).fit(
            rows.where(drawn).select("kind", array_to_vector("features").alias("x")))
        for part in re.split(r"\n\s*Tree \d+ \(weight [\d.]+\):\n", model.toDebugString)[1:]:
            self.trees.append([line for line in part.split("\n") if line.strip()])

    def probability(self, form: Column, kind: Column, features: Column) -> Column:
        """Without trees, a value of unknown kind counts as a secret if a credential's name has it."""
        if not self.trees:
            return F.coalesce(kind, F.when(form == "assigned", 0.5).otherwise(0.0))
        return F.coalesce(kind, sum((_vote(list(t), features) for t in self.trees), F.lit(0.0)) / len(self.trees))


def fit(docs: DataFrame, text_col: str = "text", path_col: str = "source") -> Forest:
    """A forest from the findings in ``docs`` whose kind is known."""
    words = dictionary(docs, text_col)
    found = docs.select(F.explode(findings(F.col(text_col), F.col(path_col).cast("string"), words)).alias("f")).select("f.*")
    return Forest(Scratch(docs.sparkSession, "secret-scan").write(found, "findings"), words)


def secrets(forest: Forest, text: Column, path: Column, least: float = 0.5) -> Column:
    """Secrets of a text, as an array of (value, name, probability, before).

    ``before`` is what stands directly in front of the value and led to it.  A null text
    gives null, one without candidates an empty array.
    """
    judged = F.transform(findings(text, path.cast("string"), forest.words), lambda f: F.struct(
        f["value"].alias("value"), f["name"].alias("name"),
        forest.probability(f["form"], f["kind"], f["features"]).alias("probability"), f["before"].alias("before")))
    return F.filter(judged, lambda f: f["probability"] >= least)


def redact(text: Column, found: Column) -> Column:
    """The text with each secret's value replaced; without secrets it stays as it is.

    A value is replaced wherever it stands, but a short one, or one that could be a plain
    word, only behind what led to it.  Long values go first, as they can hold others.
    """
    def replaced(t: Column, f: Column) -> Column:
        common = f["value"].rlike(r"^(.{0,7}|[A-Za-z ]{0,15}|[0-9.,]{0,9})$")
        before = F.when(common, f["before"]).otherwise("")
        return F.replace(t, F.concat(before, f["value"]), F.concat(before, F.lit(REDACTED)))
    ordered = F.sort_array(F.transform(found, lambda f: F.struct(
        F.length(f["value"]).alias("size"), f["value"].alias("value"), f["before"].alias("before"))), asc=False)
    return F.when(F.size(found) > 0, F.aggregate(ordered, text, replaced)).otherwise(text)
