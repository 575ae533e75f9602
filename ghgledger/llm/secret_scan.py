"""Secrets in text: candidates by pattern, false positives removed by a random forest.

Everything runs as built-in expressions and Spark's own machine learning, inside the JVM.
Candidates are runs of 16 or more key characters, and every value that follows a
credential word and a colon or equals sign, whatever its length and characters.  The
forest judges a candidate's length, changes between kinds of characters, how much it looks
like words, whether it stands in a path or for a value, and the words beside it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgledger.session import cut_lineage

_WORDS = (r"(?i:passw(?:or)?d|passwd|passphrase|passcode|pwd|secret|token|bearer|credentials?|auth|"
          r"(?:api|access|private|secret)[ _-]?key)")
#: What stands before an assigned value: a credential word, a colon or equals sign and spaces.
_ASSIGNED = _WORDS + r"[\"'`\]]{0,2}\s{0,4}(?:=>|:=|[:=]{1,2})\s{0,8}"
#: A value in quotes ends with them, any other at a space, a further URL parameter or closing signs.
_QUOTED = "|".join(rf"(?<={_ASSIGNED}{q})(?:\\.|[^{q}\\\n])++(?={q})" for q in "\"'`")
_PLAIN = (rf"(?<={_ASSIGNED}[\"'`]?)(?!(?<=[:=])[=>:])(?![\"'`])"
          r"(?:(?![.,;)\]}>\"'`]{1,3}(?:\s|$)|&\w{1,40}=|</)\S)++")
_VALUE = rf"(?<=[:=>\s\"'`])(?<=[:=>][\s\"'`]{{0,9}})(?:{_QUOTED}|{_PLAIN})"
CANDIDATE = rf"{_VALUE}|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+={{0,2}}"
#: Words that make up file names, slugs and identifiers.
DICTIONARY = ("archive article asset build cache chapter class client config content data date default demo "
              "download draft edition example export figure file final format general html icon image import index "
              "info input issue item language latest letter library list local manual media message model module "
              "month news note number object order output page paper part photo picture post preview print product "
              "project public record release report request response result sample schedule script section series "
              "server service session size source static story style summary system table template test text theme "
              "thumb title tool topic type update upload user version video view volume week world year").split()
#: Parts of words of several languages, for long words that no list holds.
SYLLABLES = ("ter na tion al ge schwin dig keit ment ver ant wort lich re pre con in for ma ble un der stand ing "
             "ung heit sprech rou des villes ci men te mos os per so li da").split()
#: The borders between strings that stand alone.
ALONE = r"(?<=[\s\"'`,;()<>])|(?=[\s\"'`,;()<>]|[.:!?](?:\s|$))"
CREDENTIAL_WORDS = _WORDS + r"\W{0,12}$"
#: Values that name, describe or fetch a secret instead of being one.
PLACEHOLDERS = (r"(?i)^(none|null|nil|undefined|true|false|yes|no|str|string|text|int|integer|bool|boolean|bytes|any|"
                r"optional|required|empty|unknown|missing|invalid|expired|hidden|redacted|n/a|input|the|an?|it|is|your|my|"
                r"his|her|our|their|you|we|he|she|they|i|to|in|of|for|and|or|not|do|see|this|that|there|what|how)\W*$|"
                r"^(?<sign>[\W_])\k<sign>*$|^<[^<>]*>?$|^[$%]?\{.*|^[$%]\(.*|^\[.*\]$|^\$[a-z_]+$|^x+$|^[a-z_][a-z_.]*+[(\[]([\"'].*)?$|"
                r"^(os|process|env|self|this|config|settings|args|request|options)\.[\w.]+$")
HARMLESS_WORDS = (r"(?i)(sha-?[0-9]*|md5|checksum|digest|hash|commit|revision|uuid|guid|isbn|doi|order|invoice|ticket|"
                  r"tracking|card|phone|tel|fax|serial|article|version)\W{0,6}$")
FEATURES = ("length", "transitions", "distinct", "digits", "upper", "dictionary", "path", "credential", "harmless",
            "assigned", "given", "password", "placeholder", "ends", "letters", "vowels", "clusters")


def _running(sizes: Column) -> Column:
    """0 and the running sums of an array, block by block, as each step copies its block."""
    last = lambda sums: F.get(sums, F.size(sums) - 1)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / 256).cast("int")), lambda b: F.slice(sizes, b * 256 + 1, 256))
    within = lambda block, start: F.aggregate(block, F.array(start), lambda sums, n: F.array_append(sums, last(sums) + n))
    return F.aggregate(blocks, F.array(F.lit(0)),
                       lambda sums, block: F.concat(F.slice(sums, F.lit(1), F.size(sums) - 1), within(block, last(sums))))


def candidates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place of a candidate: id, ``_row`` (one for each document), ``candidate``, ``start``, ``before``, ``after``."""
    found = documents.select(F.col(id), F.col(text).alias("_text")).where(F.col("_text").rlike(CANDIDATE))
    # The texts between the candidates give their places and neighbours in one pass.
    found = found.select(id, F.monotonically_increasing_id().alias("_row"),
                         F.regexp_extract_all("_text", F.lit(CANDIDATE), F.lit(0)).alias("_found"),
                         F.split("_text", CANDIDATE, -1).alias("_between"))
    sizes = F.transform("_found", lambda x, k: F.length(x) + F.length(F.get("_between", k)))
    found = found.withColumn("_ends", _running(sizes))
    last = lambda x: F.substring(x, -24, 24)
    place = lambda x, k: F.struct(
        x.alias("candidate"), (F.get("_ends", k + 1) - F.length(x)).alias("start"),
        last(F.concat_ws("", last(F.get("_between", k - 1)), F.get("_found", k - 1), last(F.get("_between", k)))).alias("before"),
        F.substring(F.concat_ws("", F.substring(F.get("_between", k + 1), 1, 8), F.get("_found", k + 1)), 1, 8).alias("after"))
    return found.select(id, "_row", F.explode(F.transform("_found", place)).alias("_place")).select(id, "_row", "_place.*")


def with_features(found: DataFrame) -> DataFrame:
    """Add the forest's features to rows of ``candidate``, ``before`` and ``after``."""
    c, size = F.col("candidate"), F.length("candidate").cast("double")
    kinds = c
    for characters, sign in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^a-zA-Z0]+", "-")):
        kinds = F.regexp_replace(kinds, characters, sign)
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / size
    flag = lambda condition: condition.cast("double")
    path = c.rlike("/.*/|^/") | F.col("before").rlike(r"[/\\.]$") | F.col("after").rlike(r"^[/\\.][A-Za-z0-9]")
    values = {
        "length": size, "transitions": (F.length(kinds) - 1) / size,
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / size,
        "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(c), "|".join(DICTIONARY), "")) / size,
        "path": flag(path), "credential": flag(F.col("before").rlike(CREDENTIAL_WORDS)),
        "harmless": flag(F.col("before").rlike(HARMLESS_WORDS)),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        "given": flag(F.col("before").rlike(_ASSIGNED + "[\"'`]?$")),
        "password": flag(F.col("before").rlike(r"(?i)(passw(or)?d|passphrase|passcode|pwd)\W{0,12}$")),
        "placeholder": flag(c.rlike(PLACEHOLDERS)),
        "ends": flag(F.col("after").rlike("^([\"'`,;)}&<]|\\s*\n|$)")),
        "letters": flag(c.rlike("^[A-Z]?[a-z]+$|^[A-Z]+$")), "vowels": share("(?i)[aeiouy]"),
        "clusters": F.length(F.regexp_replace(c, "(?i)[^bcdfghjklmnpqrstvwxz]|(?<![bcdfghjklmnpqrstvwxz])[bcdfghjklmnpqrstvwxz]{1,3}(?![bcdfghjklmnpqrstvwxz])", "")) / size,
    }
    return found.withColumns({f"f_{name}": value for name, value in values.items()})


def labelled_findings(spark: SparkSession, per_form: int = 200) -> DataFrame:
    """Findings of known kind to train on: ``candidate``, ``before``, ``after`` and ``label`` (1: secret).

    Real collections of labelled secrets can't be shared, so each form is filled with
    hashes of a counter: keys with a provider's prefix, assigned passwords and tokens on one
    side; checksums, identifiers, card numbers, slugs and file names on the other.
    """
    i = F.col("id").cast("string")
    hex_ = lambda n, salt: F.substring(F.sha2(F.concat(F.lit(salt), i), 256), 1, n)
    upper = lambda n, salt: F.upper(F.substring(F.translate(F.base64(F.unhex(F.sha2(F.concat(F.lit(salt), i), 256))), "+/=018", "ABCDEF"), 1, n))
    mixed = lambda n, salt: F.substring(F.translate(F.base64(F.unhex(F.sha2(F.concat(F.lit(salt), i), 256))), "+/=", "aB3"), 1, n)
    digits = lambda n, salt: F.substring(F.regexp_replace(F.conv(hex_(15, salt), 16, 10), "^", "4"), 1, n)
    word = lambda salt: F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    slug = lambda mark: F.concat_ws(mark, word("a"), word("b"), word("c"), F.pmod("id", F.lit(40)) + 1985)
    letters = lambda n, salt: F.translate(mixed(n, salt), "0123456789", "qWzXkVjRpG")
    part = lambda salt: F.element_at(F.array(*map(F.lit, SYLLABLES)), (F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(len(SYLLABLES))) + 1).cast("int"))
    long_word = lambda n, salt: F.concat(*(part(f"{salt}{k}") for k in range(n)))
    pick = lambda values, salt: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(len(values))) + 1).cast("int"))
    phrase = lambda mark, salt: F.concat_ws(mark, *(long_word(2, f"{salt}{k}") for k in "abcd"))
    described = ("none null true false string required your the input you it not is hidden **** <password> ${TOKEN} "
                 "{{token}} os.environ['KEY'] process.env.KEY getenv('KEY') xxxxxxxx $PASSWORD").split()
    prose, stop = "and so it was with the ", " and the"
    forms = [
        (1, F.concat(F.lit("AKIA"), upper(16, "k")), prose, stop), (1, F.concat(F.lit("AKIA"), upper(16, "l")), "key: ", "\n"),
        (1, F.concat(F.lit("ghp_"), mixed(36, "g")), prose, stop), (1, hex_(18, "p"), "that is password=", stop),
        (1, hex_(40, "t"), 'here the token = "', '" of it'), (1, mixed(32, "m"), "api_key: '", "' and"),
        (1, mixed(40, "s"), "secret = ", "\n"), (1, mixed(24, "b"), "Authorization: Bearer ", stop), (1, hex_(32, "q"), "PASSWORD: ", stop),
        (1, mixed(40, "u"), prose, stop),
        (1, F.concat(long_word(2, "A"), pick("1 7 12 42 99 123 2024".split(), "B"), word("C")), "password=", stop),
        (1, F.concat(long_word(2, "D"), pick("1 7 12 42 99 123".split(), "E"), pick("! & # $ !? %".split(), "F"), hex_(3, "G")), "password: ", stop),
        (1, F.concat(mixed(6, "H"), pick("! & # $ @ %".split(), "I"), mixed(4, "J")), 'the secret = "', '" of it'),
        (1, mixed(9, "K"), "my token: ", "\n"), (1, long_word(3, "L"), "password=", "\n"), (1, long_word(3, "M"), "Password: ", stop),
        (1, phrase("-", "N"), "secret = '", "' and"), (1, phrase(" ", "O"), 'passphrase: "', '"\n'), (1, phrase("-", "P"), "pwd=", stop),
        (1, letters(26, "Q"), "api_key='", "' and"), (1, letters(32, "R"), "token: ", stop), (1, letters(36, "S"), prose, stop),
        (1, F.lower(letters(28, "T")), "api_key = ", "\n"),
        (0, pick(described, "U"), "password: ", stop), (0, pick(described, "V"), "token = ", "\n"), (0, pick(described, "W"), 'secret: "', '",'),
        (0, long_word(2, "X"), "there is a secret: ", stop), (0, long_word(3, "Y"), "by this token: ", stop),
        (0, long_word(7, "Z"), prose, stop), (0, F.initcap(long_word(5, "aj")), prose, stop), (0, F.initcap(long_word(6, "ak")), ". ", stop),
        (0, F.upper(long_word(6, "al")), prose, stop), (0, long_word(5, "am"), "\n", ". And"), (0, phrase("-", "aa"), prose, stop), (0, phrase("/", "ab"), prose, stop),
        (0, F.concat_ws("_", word("ac"), word("ad"), word("ae")), prose, " = 1"), (0, F.concat_ws("/", word("af"), word("ag"), word("ah")), "example.org/", ".html on"),
        (0, F.repeat(pick("- _ / + -+".split(), "ai"), F.pmod("id", F.lit(40)).cast("int") + 16), "\n", "\n"),
        (0, hex_(40, "c"), "see commit ", stop), (0, hex_(64, "h"), "sha256: ", "\n"), (0, hex_(32, "5"), "md5 = ", " file"),
        (0, digits(16, "d"), prose, stop), (0, digits(16, "e"), "card ", stop), (0, digits(18, "o"), "order = ", stop),
        (0, slug("-"), prose, stop), (0, slug("_"), "name = ", "\n"), (0, slug("-"), "example.org/", ".html on"),
        (0, F.concat(F.lit("static/"), hex_(20, "f")), "https://example.org/", ".js and"), (0, hex_(24, "i"), "/images/", ".png of"),
        (0, F.concat_ws("-", hex_(8, "v"), hex_(4, "w"), hex_(4, "x"), hex_(4, "y"), hex_(12, "z")), "uuid ", stop),
        (0, F.concat_ws("-", hex_(8, "n"), hex_(4, "r"), hex_(4, "j"), hex_(4, "1"), hex_(12, "2")), prose, stop),
    ]
    rows = F.array(*(F.struct(c.alias("candidate"), F.lit(before).alias("before"), F.lit(after).alias("after"),
                              F.lit(float(label)).alias("label")) for label, c, before, after in forms))
    return spark.range(per_form).select(F.explode(rows).alias("r")).select("r.*")


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="_features").transform(with_features(found))


def train_secret_filter(findings: DataFrame, trees: int = 20, depth: int = 8, seed: int = 5) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings of both kinds."""
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(_vectors(findings).select("_features", "label").coalesce(1))


def scan_secrets(documents: DataFrame, model: RandomForestClassificationModel, id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """All findings: id, ``candidate``, ``start`` (code points), ``count``, ``score`` and ``is_secret``.

    A string that a document repeats is one finding.  Each of its places is judged with the
    words beside it, and the highest score counts.  Null and empty texts have none.
    """
    model = model.copy().setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    judged = model.transform(_vectors(candidates(documents, id, text)))
    judged = judged.select(id, "_row", "candidate", "start", vector_to_array("_probability")[1].alias("score"))
    strings = judged.groupBy("_row", id, "candidate").agg(
        F.min("start").alias("start"), F.count("*").cast("int").alias("count"), F.max("score").alias("score"))
    return strings.select(id, "candidate", "start", "count", "score", (F.col("score") >= 0.5).alias("is_secret"))


def remove_secrets(documents: DataFrame, model: RandomForestClassificationModel, id: str = "doc_id",
                   text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mask``.

    A secret is masked at each place where it is a candidate, and wherever else it stands
    alone between spaces, quotes, brackets or commas.  Plain words are masked only as a value,
    as they also have other uses.  Null and empty texts and repeated rows pass unchanged.
    """
    found = scan_secrets(documents, model, id, text).where("is_secret")
    found = cut_lineage(found.groupBy(F.col(id).alias("_id")).agg(F.sort_array(F.collect_set("candidate")).alias("_secrets")))
    masked = lambda parts, secrets: F.transform(parts, lambda part: F.when(_holds(secrets, part), F.lit(mask)).otherwise(part))
    values = masked(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.col("_secrets"))
    once = F.array_join(F.flatten(F.zip_with(F.split(text, CANDIDATE, -1), values, lambda between, value: F.array(
        between, F.coalesce(value, F.lit(""))))), "")
    peculiar = F.filter("_secrets", lambda secret: ~secret.rlike(r"^\p{L}*$|^.{1,3}$"))
    touched = (documents.join(found, F.col(id).eqNullSafe(F.col("_id")), "left")
               .withColumn("_again", F.when(F.size("_secrets") > 0, peculiar)))
    cleaned = F.array_join(masked(F.split(once, ALONE, -1), F.col("_again")), "")
    return touched.withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(cleaned)).select(documents.columns)


def _holds(ordered: Column, value: Column) -> Column:
    """Whether a sorted array holds a value, by halving steps."""
    steps = F.array(*(F.lit(1 << k) for k in range(24, -1, -1)))
    at = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(F.get(ordered, at + step) <= value, at + step).otherwise(at))
    return F.coalesce(F.get(ordered, at) == value, F.lit(False))
