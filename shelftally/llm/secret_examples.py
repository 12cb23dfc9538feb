"""Synthetic training data for the secret filter, for teams without labelled findings yet.

All values are generated from a hash of the row number. None is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftally.llm.corpus import sql_text

# Names and phrases that precede a value.
_SECRET_NAMES = (
    "token access_token auth_token api_key apiKey secret client_secret SECRET_KEY password passwd"
    " DB_PASSWORD private_key aws_secret_access_key credentials"
).split()
_NON_SECRET_NAMES = (
    "sha1 sha256 md5 checksum digest commit revision integrity etag uuid id public_key"
).split()
_GENERIC_NAMES = (
    "name title class url format type host value note Author Keywords".split()
)
_ASSIGNMENTS = (' = "', "=", ": ", '": "', " = '", '="', " = ", "' => '")
_QUOTED_ASSIGNMENTS = [
    assignment for assignment in _ASSIGNMENTS if assignment[-1] in "\"'"
]
_PASSWORD_CONTEXTS = ("my password is ", "login --password ", "with the password ")
_KEY_CONTEXTS = ("the api key is ", "use the token ", "run --secret ")
_PUBLIC_DATA_CONTEXTS = ("data:image/png;base64,", "ssh-rsa ", "ssh-ed25519 ")
_PROSE_CONTEXTS = (
    "and then the ",
    "as it was, ",
    "of this.\n",
    "see also ",
    "mit der ",
    "de la ",
    "",
)
_PATHS = (
    "",
    "",
    "crawl",
    "src/app.py",
    "config/prod.env",
    "deploy.yaml",
    "docs/guide.md",
)
_SAMPLE_PATHS = ("tests/test_login.py", "examples/demo.js", "fixtures/users.json")
# URL and email address fragments, and timestamp formats.
_HOST_CONTEXTS = ("write to ada@", "from bo.12@", "visit ", "host: ", 'url = "')
_LOGIN_CONTEXTS = ("postgres://admin:", "mysql://root:", "redis://:", "https://deploy:")
_PAGE_ID_CONTEXTS = (
    "https://example.com/watch?v=",
    "/list?page=2&ref=",
    "https://example.org/#",
)
_SUBDOMAINS = ("www", "mail", "cdn", "api", "static")
_DOMAINS = (".example.com", ".example.org", ".shop.example", ".uni-nord.invalid")
_URL_SUFFIXES = ("", ".html", ".png", "?page", ".html?lang")
_TIME_FORMATS = ("yyyy-MM-dd'T'HH", "yyyyMMdd'T'HHmmss'Z'", "yyyy-MM-dd_HH-mm-ss")
# Well-known access key prefixes.
_KEY_PREFIXES = ("ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "eyJ", "hf_", "glpat-")
_PLACEHOLDERS = (
    "your_api_key_here YOUR_SECRET_TOKEN changeme xxxxxxxxxxxxxxxxxxxx ************ ${API_TOKEN}"
    " os.environ.get( process.env.ACCESS_TOKEN settings.SECRET_KEY get_password() replace-with-key"
).split()
_QUOTED_PLACEHOLDERS = (
    "<password>|<your api key>|<insert token here>|{{ vault_secret }}|${{ secrets.ACCESS_TOKEN }}"
    "|${API_KEY:-changeme}|user:password|Type a new password:|Wrong password, try again."
    "|Use at least 12 characters|The token has expired|read:user,write:data"
).split("|")
_LOGIN_PLACEHOLDERS = (
    "password pass PASSWORD ${DB_PASSWORD} <password> ******** xxxx".split()
)
_PUBLIC_BLOCKS = ("CERTIFICATE", "PUBLIC KEY", "PGP SIGNATURE")
_NAME_PARTS = (
    "request handler default config user account service message factory value".split()
)
_SYLLABLES = (
    "an at ble cion der ea ed ein en er es ge ha he heit in ing keit la lich ly ment nd nt on or"
    " ou que re sch sh st th ti tion tre tz ung ver wh"
).split()


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = 12_000
) -> DataFrame:
    """Generate labelled keys, passwords and false positives to train ``fit_secret_filter``."""
    secret_ctx = _assignment_sql(_SECRET_NAMES)
    non_secret_ctx = _assignment_sql(_NON_SECRET_NAMES)
    generic_ctx = _assignment_sql(_GENERIC_NAMES)
    prose_ctx = _random_choice_sql(_PROSE_CONTEXTS, "prose")
    mixed_ctx = f"elt(1 + {_random_int_sql('place', 4)}, {secret_ctx}, {generic_ctx}, {prose_ctx}, {prose_ctx})"
    neutral_ctx = f"elt(1 + {_random_int_sql('place', 4)}, {non_secret_ctx}, {generic_ctx}, {prose_ctx}, {prose_ctx})"
    base64 = "replace(base64(unhex(sha2(string(id), 384))), '=')"
    base62 = f"translate({base64}, '+/', 'aZ')"
    token = f"left(if({_random_int_sql('base', 3)} = 0, {base64}, {base62}), 20 + {_random_int_sql('size', 44)})"
    digest = f"left(sha2(string(id), 256), 24 + 8 * {_random_int_sql('size', 6)})"
    uuid = "regexp_replace(md5(string(id)), '(.{8})(.{4})(.{4})(.{4})(.*)', '$1-$2-$3-$4-$5')"
    number = (
        f"left(repeat(string(abs(hash(id))), 4), 10 + {_random_int_sql('size', 12)})"
    )
    symbol = _random_choice_sql("!#%*", "sign")
    password = f"concat(initcap({_random_concat_sql(_SYLLABLES, 3)}), {_random_int_sql('digits', 9000)}, {symbol})"
    random_letters = f"lower(regexp_replace({base62}, '[0-9]', ''))"
    word = f"left(if(id % 3 = 0, {random_letters}, {_random_concat_sql(_SYLLABLES, 20)}), 16 + {_random_int_sql('size', 30)})"
    cased_word = (
        f"elt(1 + {_random_int_sql('case', 3)}, {word}, initcap({word}), upper({word}))"
    )
    raw_identifier = _random_concat_sql(
        _NAME_PARTS, 4, _random_choice_sql(("_", "-", ".", "/", " "), "joint")
    )
    identifier = f"if({raw_identifier} LIKE '% %', replace(initcap({raw_identifier}), ' '), {raw_identifier})"
    short_token = f"left({base62}, 10 + {_random_int_sql('size', 10)})"
    quoted_ctx = f"{_random_choice_sql(_SECRET_NAMES, 'name')} || {_random_choice_sql(_QUOTED_ASSIGNMENTS, 'assignment')}"
    delimiter = _random_choice_sql("&;,:=<> ", "divider")
    head = f"if(id % 3 = 0, {password}, right({base62}, {_random_int_sql('head', 9)}))"
    tail = f"substring({base62}, 21, 8 + {_random_int_sql('tail', 8)})"
    tail_with_symbol = f"overlay({tail} PLACING {_random_choice_sql('&;,:=<>!#$@^', 'mark')} FROM 1 + {_random_int_sql('at', 12)})"
    delimited_secret = (
        f"concat({head}, {delimiter}, {tail_with_symbol}, if(id % 2 = 0, {symbol}, ''))"
    )
    short_word = f"left({word}, 8 + {_random_int_sql('cut', 20)})"
    brand = f"replace(initcap({_random_concat_sql(_SYLLABLES, 2)} || ' ' || left({word}, 6)), ' ')"
    pem_body = f"repeat({base64} || '\\n', 1 + id % 25)"
    password_ctx = _random_choice_sql(_PASSWORD_CONTEXTS, "before")
    login_ctx = _random_choice_sql(_LOGIN_CONTEXTS, "before")
    host = f"concat({_random_choice_sql(_SUBDOMAINS, 'host')}, id % 12, {_random_choice_sql(_DOMAINS, 'domain')})"
    url = f"concat({host}, '/', {_random_concat_sql(_NAME_PARTS, 2, _random_choice_sql('/-', 'joint'))}, '/', id)"
    timestamp = f"date_format(timestamp_seconds(abs(hash(id))), {_random_choice_sql(_TIME_FORMATS, 'time')})"
    grouped_number = f"regexp_replace({number}, r'(\\d{{3}})(?=\\d)', '$1' || {_random_choice_sql('-.', 'joint')})"
    regular_path = _random_choice_sql(_PATHS, "path")
    sample_path = _random_choice_sql(_SAMPLE_PATHS, "path")
    templates = [
        (True, secret_ctx, token, regular_path),
        (True, secret_ctx, digest, regular_path),
        (True, secret_ctx, uuid, regular_path),
        (True, secret_ctx, password, regular_path),
        (True, secret_ctx, short_token, regular_path),
        (True, quoted_ctx, delimited_secret, regular_path),
        (
            True,
            quoted_ctx,
            f"overlay({password} PLACING {delimiter} FROM 3 + id % 5 FOR 0)",
            regular_path,
        ),
        (
            True,
            password_ctx,
            f"if(id % 2 = 0, {password}, {short_token})",
            regular_path,
        ),
        (True, login_ctx, f"if(id % 2 = 0, {password}, {short_token})", regular_path),
        (
            True,
            _random_choice_sql(_KEY_CONTEXTS, "before"),
            f"if(id % 3 = 0, {token}, {digest})",
            regular_path,
        ),
        (
            True,
            "'post to https:'",
            f"'//hooks.example.com/services/' || {token}",
            regular_path,
        ),
        (
            True,
            "'Authorization: Bearer '",
            f"if(id % 2 = 0, {token}, {digest})",
            regular_path,
        ),
        (
            True,
            mixed_ctx,
            f"{_random_choice_sql(_KEY_PREFIXES, 'prefix')} || {token}",
            regular_path,
        ),
        (True, mixed_ctx, f"'AKIA' || upper(left({base62}, 16))", regular_path),
        (True, mixed_ctx, _pem_block_sql("'PRIVATE KEY'", pem_body), regular_path),
        (
            True,
            prose_ctx,
            f"left({base62}, 28 + {_random_int_sql('size', 20)})",
            regular_path,
        ),
        (
            True,
            prose_ctx,
            f"concat_ws('.', left({base62}, 2 + id % 22), right({base62}, 40))",
            regular_path,
        ),
        (True, secret_ctx, token, sample_path),
        (False, secret_ctx, password, sample_path),
        (False, neutral_ctx, digest, regular_path),
        (False, neutral_ctx, uuid, regular_path),
        (False, neutral_ctx, number, regular_path),
        (False, non_secret_ctx, token, regular_path),
        (False, secret_ctx, _random_choice_sql(_PLACEHOLDERS, "value"), regular_path),
        (
            False,
            quoted_ctx,
            _random_choice_sql(_QUOTED_PLACEHOLDERS, "value"),
            regular_path,
        ),
        (False, mixed_ctx, identifier, regular_path),
        (
            False,
            neutral_ctx,
            f"concat({identifier}, '_', {_random_int_sql('digits', 3000)})",
            regular_path,
        ),
        (False, prose_ctx, cased_word, regular_path),
        (False, neutral_ctx, short_word, regular_path),
        (
            False,
            password_ctx,
            f"{short_word} || {_random_choice_sql(('', '', '.', '!', ')'), 'end')}",
            regular_path,
        ),
        (
            False,
            generic_ctx,
            f"{brand} || {_random_choice_sql(('', '42', '-19', '.'), 'end')}",
            regular_path,
        ),
        (
            False,
            login_ctx,
            _random_choice_sql(_LOGIN_PLACEHOLDERS, "value"),
            regular_path,
        ),
        (
            False,
            mixed_ctx,
            _pem_block_sql(_random_choice_sql(_PUBLIC_BLOCKS, "block"), pem_body),
            regular_path,
        ),
        (
            False,
            mixed_ctx,
            f"{_random_choice_sql(('AAAAB3', 'AAAAC3', 'pk_live_'), 'prefix')} || {token}",
            regular_path,
        ),
        (
            False,
            _random_choice_sql(_PUBLIC_DATA_CONTEXTS, "before"),
            f"repeat({base64}, 1 + id % 9)",
            regular_path,
        ),
        (
            False,
            _random_choice_sql(_PAGE_ID_CONTEXTS, "before"),
            f"if(id % 2 = 0, {short_token}, {token})",
            regular_path,
        ),
        (False, "'see https:'", f"concat('//', {host}, '/d/', {token})", regular_path),
        (
            False,
            _random_choice_sql(_HOST_CONTEXTS, "before"),
            f"if(id % 2 = 0, {host}, {url})",
            regular_path,
        ),
        (
            False,
            "'see https:'",
            f"concat('//', {url}, {_random_choice_sql(_URL_SUFFIXES, 'end')})",
            regular_path,
        ),
        (
            False,
            neutral_ctx,
            f"if(id % 2 = 0, {timestamp}, {grouped_number})",
            regular_path,
        ),
        (
            False,
            prose_ctx,
            f"concat({word}, '.', {_random_int_sql('digits', 100)})",
            regular_path,
        ),
        (
            False,
            f"'dummy_' || {secret_ctx}",
            token,
            f"if(id % 2 = 0, {regular_path}, {sample_path})",
        ),
    ]
    after = _random_choice_sql(
        ('"\n', "\n", " and so on", '", ', ". Then", ""), "after"
    )
    records = ", ".join(
        f"struct({label} AS is_secret, {before} AS before, {value} AS value, {path} AS path)"
        for label, before, value, path in templates
    )
    # Spark interprets expressions inside a lambda, which is faster here than code generation.
    findings_sql = f"inline(transform(array(row_number), id -> array({records}))[0])"
    seed_rows = spark.range(0, num_rows // len(templates), numPartitions=1)
    seed_rows = seed_rows.selectExpr("id AS row_number", f"{after} AS after")
    after_with_quote = F.concat(F.regexp_extract("before", "[\"']$", 0), "after")
    after_col = F.when(F.col("before").isin(*_LOGIN_CONTEXTS), "@db").otherwise(
        after_with_quote
    )
    return seed_rows.selectExpr(findings_sql, "after").withColumn("after", after_col)


def _random_int_sql(salt: str, upper_bound: int) -> str:
    return f"pmod(hash(id, '{salt}'), {upper_bound})"


def _random_choice_sql(options: Sequence[str], salt: str) -> str:
    options_sql = sql_text("~".join(options))
    return f"split_part({options_sql}, '~', 1 + {_random_int_sql(salt, len(options))})"


def _assignment_sql(names: Sequence[str]) -> str:
    return f"{_random_choice_sql(names, 'name')} || {_random_choice_sql(_ASSIGNMENTS, 'assignment')}"


def _pem_block_sql(label: str, body: str) -> str:
    return f"concat('-----BEGIN ', {label}, '-----\\n', {body}, '-----END ', {label}, '-----')"


def _random_concat_sql(parts: Sequence[str], count: int, separator: str = "''") -> str:
    parts_sql = sql_text("~".join(parts))
    part = f"split_part({parts_sql}, '~', 1 + pmod(hash(id, turn), {len(parts)}))"
    return f"array_join(transform(sequence(1, {count}), turn -> {part}), {separator})"
