import random
import re

from pyspark.sql import functions as F

from ledgerbook.llm import secrets

# Credentials below are made up for the tests.
KNOWN = re.compile(r'AKIA[A-Z0-9]{16}|(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}')


def test_finds_planted_secrets_and_nothing_else(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet").select("doc_id", "text")
    model = secrets.train(secrets.findings(docs))
    for row in secrets.redact(secrets.find_secrets(docs, model).withColumn("original", docs.text)).collect():
        places = [(m.start(), m.end() - m.start()) for m in KNOWN.finditer(row.original or "")]
        assert [(s.start, s.length) for s in row.secrets] == places
        assert row.text == (row.original and KNOWN.sub("[SECRET]", row.original))


def test_forest_tells_unknown_formats_apart(spark):
    made = random.Random(3)
    key = lambda n: "".join(made.choices("0123456789abcdefABCDEF", k=n)) + "7a"
    rows = [(f'the token = "{key(38)}" and mail bob.{i}@mail{i}.example.com was there',) for i in range(200)]
    model = secrets.train(secrets.findings(spark.createDataFrame(rows, "text string")))
    texts = [f"the credential {key(38)} was", "see chapter.seven.part.2 there", None, "", "🙂 " * 50_000 + f"password={key(20)}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, secrets string")
    found = {r.n: [s.start for s in r.secrets] for r in secrets.find_secrets(docs, model).collect()}
    assert found == {0: [15], 1: [], 2: [], 3: [], 4: [100_009]}


def test_no_findings(spark):
    docs = spark.createDataFrame([("nothing here",)], "text string")
    model = secrets.train(secrets.findings(docs))
    assert secrets.find_secrets(docs, model).first().secrets == []
    assert secrets.find_secrets(docs.limit(0), model).count() == 0


def test_short_and_odd_values_of_credentials(spark):
    # All values are made up for the test.
    made = random.Random(4)
    key = lambda n: "".join(made.choices("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJK", k=n)) + "7a"
    rows = [(f'the password = "{key(20)}" and mail bob.{i}@mail{i}.example.com was there',) for i in range(300)]
    model = secrets.train(secrets.findings(spark.createDataFrame(rows, "text string")))
    values = ["hunter2", "x9!kQ#4$z&Lp", "qXzvKwJpRtG", "p8", "Zk4# w9Qx!7b"]
    texts = [f'the password = "{v}" and mail' for v in values] + [f"set password={values[1]} there"]
    assert [[c[1] for c in secrets.candidates(t)] for t in texts] == [[v] for v in [*values, values[1]]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "the password = there and mail"])], "n long, text string")
    found = {r.n: r.text for r in secrets.redact(secrets.find_secrets(docs, model)).collect()}
    assert [found[i] for i in (0, 1, 2, 4)] == ['the password = "[SECRET]" and mail'] * 4
    assert found[5] == "set password=[SECRET] there" and found[6] == "the password = there and mail"
    # Certain formats within a longer value.
    assert secrets.known_label("see AKIA" + "A1B2" * 4, 'secret = "') == secrets.known_label("0a" * 9 + "&user=x", "token=") == 1


def test_copies_of_a_finding_do_not_decide_the_sample(spark):
    # One made-up token in many places, and copies of one of them.
    token = "0a1b2c3d4e5f6a7b8c9d"
    rows = [(token, f'{i} token = "', "", 1) for i in range(3000)] + [(token, 'token = "', "", 1)] * 3000 \
        + [(f"bob{i}@mail.example.com", "mail ", "", 0) for i in range(50)]
    labelled = spark.createDataFrame(rows, "found string, before string, after string, is_secret int")
    sizes = []
    for value in (token, token[::-1], token.upper()):
        part = labelled.withColumn("found", F.when(F.col("is_secret") == 1, value).otherwise(F.col("found")))
        model = secrets.train(part, most_each=300, trees=2)
        sizes.append(len(model.trees))
    assert sizes == [2, 2, 2]


def test_program_code_is_no_secret(spark):
    # Keys are made up for the test.
    made = random.Random(6)
    key = lambda: "".join(made.choices("0123456789abcdef", k=38)) + "7a"
    words = "read the access list from each request and get user names in order to send them on".split()
    rows = [(f'{" ".join(made.sample(words, 9))} token = "{key()}" and mail bob.{i}@mail{i}.example.com',) for i in range(300)]
    model = secrets.train(secrets.findings(spark.createDataFrame(rows, "text string")))
    texts = ["token = get_access_token_v2_from_request() and", "token = request.headers[0] and", "password = user_names_v2_from_list and",
             f"token = {key()} and", "secret = AKIA" + "A1B2" * 4]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, text string")
    found = {r.n: len(r.secrets) for r in secrets.find_secrets(docs, model).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1}
