"""Synthetic labelled findings to bootstrap a secret model until reviewed findings are available.

Values are generated from hashes to mimic common formats. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    elt,
    expr,
    format_string,
    initcap,
    left,
    lit,
    printf,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
)

from palitan.llm.secret_scan import (
    KEY_PREFIXES,
    SecretModel,
    fit_secret_model,
    read_dictionary,
)
from palitan.runtime import checkpoint_to_parquet

# Variable names for credentials and other values, and assignment syntax templates.
_SECRET_NAMES = (
    "api_key",
    "apiKey",
    "access_token",
    "AUTH_TOKEN",
    "client_secret",
    "credentials",
    "DB_PASSWORD",
    "passwd",
    "password",
    "secret",
    "SECRET_KEY",
    "token",
)
_HASH_NAMES = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "id",
    "md5",
    "request_id",
    "sha256",
    "uuid",
)
_OTHER_NAMES = (
    "class",
    "file",
    "handler",
    "host",
    "name",
    "note",
    "output",
    "title",
    "url",
)
_ASSIGNMENT_TEMPLATES = ('%s = "', "%s = '", "%s = ", "%s=", '%s="', "%s: ", '"%s": "')
# Non-assignment context that precedes a credential, and generic context for any value.
_SECRET_CONTEXT_PREFIXES = (
    "Authorization: Bearer ",
    "the password is ",
    "PRIVATE KEY-----\n",
    "--token ",
)
_PROSE_CONTEXT_PREFIXES = (
    "",
    "\n",
    "as shown in ",
    "write to ",
    "see ",
    "siehe auch ",
    "con el ",
    "(",
    "@",
)
_CONTEXT_SUFFIXES = (
    "",
    "\n",
    '"\n',
    "',",
    ". Then it",
    " and the rest",
    " for details",
    ")",
)
_PATHS = (
    "",
    "",
    "web",
    "forum/thread",
    "src/client.py",
    ".env",
    "config/settings.yml",
    "deploy/app.tf",
    "tests/test_login.py",
    "docs/setup.md",
    "README.md",
    "examples/basic.js",
    "yarn.lock",
)
# Placeholders used in documentation instead of real keys.
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "your-access-token",
    "changeme",
    "replace_with_secret",
    "password",
    "xxxxxxxxxxxxxxxxxxxx",
    "XXXXXXXX",
    "00000000000000000000",
    "************",
    "os.environ.get",
    "process.env.API_TOKEN",
    "$SECRET_VALUE",
    "undefined",
    "required",
)


def starter_model(spark: SparkSession, tokenizer_path: str) -> SecretModel:
    """Fit a model on the seed findings, using a tokenizer's words as the dictionary."""
    dictionary = read_dictionary(tokenizer_path)
    return fit_secret_model(generate_seed_findings(spark, dictionary), dictionary)


def generate_seed_findings(
    spark: SparkSession, dictionary: Sequence[str], n_findings: int = 6000
) -> DataFrame:
    """Generate rows of ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    Positives are random strings in a credential context, and vendor keys in any context.
    Negatives are digests in other contexts, placeholders, numbers, identifiers and addresses.
    """
    rng = _RandomColumns()
    vocab = split(lit(" ".join(dictionary)), " ")
    word_indices = array(*(rng.below(len(dictionary)) for _ in range(3)))
    df = spark.range(n_findings).withColumn(
        "words", transform(word_indices, lambda i: vocab[i])
    )

    secret_context = rng.one_of(
        *[rng.assignment(_SECRET_NAMES)] * 3, rng.text(_SECRET_CONTEXT_PREFIXES)
    )
    hash_prefix = concat(rng.text(_HASH_NAMES), lit(" "))
    hash_context = rng.one_of(rng.assignment(_HASH_NAMES), hash_prefix)
    neutral_context = rng.one_of(
        rng.assignment(_OTHER_NAMES), *[rng.text(_PROSE_CONTEXT_PREFIXES)] * 2
    )
    scenarios = [
        (True, secret_context, rng.digest()),
        (True, secret_context, rng.one_of(rng.base64(), rng.vendor_key())),
        (True, secret_context, rng.password()),
        (True, neutral_context, rng.vendor_key()),
        (False, secret_context, rng.one_of(rng.text(_PLACEHOLDERS), rng.identifier())),
        (False, hash_context, rng.one_of(rng.digest(), rng.base64(), rng.number())),
        (False, neutral_context, rng.one_of(rng.digest(), rng.number())),
        (False, neutral_context, rng.one_of(rng.identifier(), rng.address())),
    ]
    labels, contexts, values = zip(*scenarios)
    scenario_index = rng.below(len(scenarios)) + 1
    findings = df.select(
        rng.text(_PATHS).alias("path"),
        elt(scenario_index, *contexts).alias("before"),
        elt(scenario_index, *values).alias("value"),
        rng.text(_CONTEXT_SUFFIXES).alias("after"),
        element_at(lit(list(labels)), scenario_index).alias("is_secret"),
    )
    return checkpoint_to_parquet(findings)


class _RandomColumns:
    """Generates independent pseudo-random columns from a row's ``id`` and its three ``words``."""

    def __init__(self) -> None:
        self._n_drawn = 0

    def below(self, limit: int) -> Column:
        self._n_drawn += 1
        return expr(f"int(pmod(xxhash64({self._n_drawn}, id), {limit}))")

    def one_of(self, *options: Column) -> Column:
        return elt(self.below(len(options)) + 1, *options)

    def text(self, options: Sequence[str]) -> Column:
        return split(lit("\t".join(options)), "\t")[self.below(len(options))]

    def assignment(self, names: Sequence[str]) -> Column:
        return printf(self.text(_ASSIGNMENT_TEMPLATES), self.text(names))

    def digest(self) -> Column:
        digits = left(self._hex(), 8 * self.below(7) + 16)
        uuid = regexp_replace(
            self._hex(), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        )
        return self.one_of(digits, digits, upper(digits), uuid)

    def base64(self) -> Column:
        return F.base64(unhex(left(self._hex(), 2 * self.below(42) + 30)))

    def vendor_key(self) -> Column:
        mixed_case_key = concat(self.text(KEY_PREFIXES), self._alphanumeric(20, 48))
        aws_key = concat(lit("AKIA"), upper(self._alphanumeric(16, 16)))
        return self.one_of(mixed_case_key, mixed_case_key, aws_key)

    def password(self) -> Column:
        leetspeak = translate(initcap(self._words("%s%s")), "aeio", "4310")
        human_password = concat(
            leetspeak, self.below(1000), self.text(("", "!", "#", "$"))
        )
        return self.one_of(human_password, self._alphanumeric(10, 32))

    def number(self) -> Column:
        digits = left(translate(self._hex(), "abcdef", "135790"), self.below(14) + 8)
        return self.one_of(digits, regexp_replace(digits, r"(\d{4})(?=\d)", "$1-"))

    def identifier(self) -> Column:
        snake = self._words("%s_%s_%s")
        camel = replace(initcap(self._words("%s %s %s")), lit(" "))
        joined = self._words("%s%s%s")
        prefixed = concat(self.text(("hf_", "npm_", "sk-")), snake)
        uppercase = upper(self.one_of(snake, joined))
        return self.one_of(
            snake, camel, joined, prefixed, uppercase, self._words("%s.%s")
        )

    def address(self) -> Column:
        templates = ("%s%s.", "%s%s%s", "%s/%s/%s_v", "%s-%s-1.", "%s.%s")
        numbered = concat(self.one_of(*map(self._words, templates)), self.below(100))
        return concat(numbered, self.text(("", "", ".example.org", ".html")))

    def _hex(self) -> Column:
        return sha2(self.below(2**31 - 1).cast("string"), 512)

    def _alphanumeric(self, min_length: int, max_length: int) -> Column:
        chars = regexp_replace(F.base64(unhex(self._hex())), "[^A-Za-z0-9]", "")
        return left(chars, self.below(max_length - min_length + 1) + min_length)

    def _words(self, template: str) -> Column:
        return format_string(
            template, *(col("words")[i] for i in range(template.count("%")))
        )
