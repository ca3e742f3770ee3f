"""URL filter: host and path rules first, then a logistic regression on hashed character n-grams.

Everything runs as built-in column expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in the names of unwanted sites: gambling, adult content, dubious sales, advert tracking, malware and spam.
UNWANTED_WORDS = """
casino poker jackpot roulette slots gambling betting bets bingo lottery porn xxx adult escort camgirls hookup
viagra cialis pills replica payday quickloan getrich adserver adclick popunder tracker warez crack keygen torrent
malware phishing spyware spam linkfarm clickbait doorway
"""
#: Words in the names of ordinary sites.
ORDINARY_WORDS = """
library museum university college school hospital theatre orchestra railway airport station weather kitchen recipes
garden history science physics astronomy biology medicine law journal newspaper magazine daily evening morning times
herald post tribune gazette review forum wiki docs software developer computer network mobile phone camera photo
music guitar piano dance film cinema book author poetry writing language teacher student children family parent
health fitness running cycling football tennis chess swimming mountain river island harbour coast forest valley
village city county national public council ministry parliament election energy water solar engine motor bicycle
travel hotel camping hiking maps market bakery coffee tea wine cheese farm horse dog cat bird fish insect flower
tree wood stone glass paper metal textile fashion design studio gallery paint craft repair house home build roof
bank insurance tax salary career office consult partner society club church temple charity volunteer community
north south east west winter summer spring autumn
"""
#: Addresses that sites of both kinds use.
FRONTS = ("www.", "", "blog.", "m.", "news.")
PATHS = ("/", "/index.html", "/en/12", "/page/3", "/2021/04/title.html", "/about", "/articles/55")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or when ``://`` is missing."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL when none fits.

    A rule is ``(host/path, verdict)``: it fits its host and every subdomain, on paths that start with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column) -> Column:
    """Every run of three and of four characters of host and path, with both ends marked and numbers as 0."""
    chars = F.split(F.regexp_replace(F.concat(F.lit("^"), host, path, F.lit("$")), "[0-9]+", "0"), "")

    def runs(n: int) -> Column:
        last = F.size(chars) - n + 1
        at = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.array_join(F.slice(chars, i, n), ""))

    return F.concat(runs(3), runs(4))


def _features(df: DataFrame, url: str, buckets: int) -> DataFrame:
    host, path = host_and_path(F.col(url))
    df = df.withColumns({"host": host, "path": path})
    df = df.withColumn("_grams", _grams(F.col("host"), F.col("path")))
    return HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True).transform(df).drop("_grams")


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 14, penalty: float = 0.0001) -> LogisticRegressionModel:
    """Logistic regression on a small table with columns ``url`` and ``unwanted`` (0.0 or 1.0)."""
    fit = LogisticRegression(featuresCol="_features", labelCol="unwanted", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted", regParam=penalty, standardization=False, maxIter=50)
    return fit.fit(_features(labelled, "url", buckets))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: invented sites named after each word alone and before or after an ordinary word.

    Columns ``url``, ``unwanted`` (0.0 or 1.0) and ``name``, a number for each site. Only the words tell both kinds
    apart, as they share their front parts, second words and paths.
    """
    ordinary, unwanted = ORDINARY_WORDS.split(), UNWANTED_WORDS.split()
    rows = []
    for label, words in ((1.0, unwanted), (0.0, ordinary)):
        for k, word in enumerate(words):
            other = [ordinary[(7 * k + 31 * n + 1) % len(ordinary)] for n in range(4)]
            for name in (word, f"{word}-{other[0]}", f"{other[1]}-{word}", word + other[2], other[3] + word):
                n = len(rows)
                rows.append((f"http://{FRONTS[n % len(FRONTS)]}{name}.example{PATHS[n % len(PATHS)]}", label, n))
    return spark.createDataFrame(rows, "url string, unwanted double, name long")


def judge_urls(df: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]], url: str = "url", key: str = "page_id") -> DataFrame:
    """One row per input row: key, host, path, rule, chance that the site is unwanted, and allow or block.

    A fitting rule decides; otherwise the model blocks from a chance of one half. NULL and malformed URLs have
    an empty host and path and are judged by the model; repeated rows stay repeated; other columns are ignored.
    """
    df = _features(df.select(F.col(key), F.col(url).alias("_url")), "_url", model.numFeatures)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    chance = vector_to_array("_probability")[1]
    judged = F.coalesce(verdict, F.when(chance >= 0.5, "block").otherwise("allow"))
    return model.transform(df).select(key, "host", "path", rule.alias("rule"), judged.alias("verdict"), chance.alias("unwanted_chance"))
