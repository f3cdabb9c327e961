"""URL filter: site rules first, then a logistic regression on character n-grams.

Rules name a host and a path prefix and hold for all subdomains; the longest
that fits decides. URLs without a rule are judged by a model that reads hashed
character n-grams of host and path, trained from a small labelled table.
Parsing, rules, training and scoring are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbwise.sources.tables import table_path

FEATURES = 1 << 14
SIZES = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path prefix, verdict)
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Made-up sites of the kinds that a crawl should leave out, and of ordinary ones.
UNWANTED = """
casino casino-royal casino-bonus win-casino online-casino mega-casino live-casino-club poker-win win-jackpot slots-win big-win-casino
free-bets sports-bets bets-online best-bets betting-tips sure-bets-today cheap-pills buy-pills pills-shop
diet-pills-now cheap-meds online-pharmacy-rx spam-links spam-mailer mail-spam-net link-farm seo-farm content-farm
spam-blog-farm ads ads-server ads-network ads-click web-track track-ads track-pixel click-track adserver ad-tracker popup-ads banner-ads adult-video
adult-chat adult-cams xxx-adult free-adult-x sexy-cams payday-loans cheap-loans-fast replica-watches cheap-replica
""".split()
ORDINARY = """
gardening weather library museum university-press cityhall history recipes cooking-school physics chemistry
mathematics travel-notes mountain-guide railway timetable newsroom morning-post daily-herald science-journal
open-archive book-review poetry theatre orchestra music-lessons football-club chess hiking birdwatching astronomy
geology medicine-today hospital nursing law-review parliament economics statistics software-docs code-notes
linux-handbook photography painting sculpture architecture woodworking pottery knitting the-reader thinking
northern-star eastern-times another-story together theatre-rows inland-waters heather-stone online-courses
winter-sports farmers-market trackside-cafe adventure bettina-maria pillars-of-rome free-library spanish-lessons
""".split()

# Made-up pages of both kinds, as they stand on hosts that tell nothing.
UNWANTED_PAGES = """
casino/bonus free-spins/slots win/jackpot sports-bets/odds buy/cheap-pills pharmacy/no-prescription ads/click ads/banner.gif
track/pixel.gif popup/offer affiliate/redirect adult/cams xxx/videos payday/loans replica/watches spam/subscribe
casino-games/poker cheap-meds/order adserver/track best-bets/today
""".split()
ORDINARY_PAGES = """
articles/weather news/local museum/opening-hours recipes/soup history/railways lessons/physics library/catalogue travel/mountains
gardening/roses science/astronomy docs/install reviews/books courses/statistics sports/football-club health/nursing
about/contact archive/letters music/orchestra law/parliament economy/markets
""".split()
PLAIN_HOSTS = ["www.example", "pages.host", "m.site", "home.server"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table: url and label (1: unwanted).

    Each site has the same paths, so hosts are learned from their names alone,
    and pages of both kinds share their hosts, so paths are learned as well.
    """
    paths = ["", "/", "/en/12", "/de/7.html", "/fr/archive/3", "/es/5?page=2"]
    rows = [(f"https://{sub}{site}.{top}{path}", label)
            for label, sites in ((1, UNWANTED), (0, ORDINARY)) for i, site in enumerate(sites)
            for sub, top, path in ((("www.", "", "blog.", "m.")[(i + j) % 4], ("com", "org", "example.com")[j % 3], p)
                                   for j, p in enumerate(paths))]
    rows += [(f"https://{host}.{top}/{page}", label) for label, pages in ((1, UNWANTED_PAGES), (0, ORDINARY_PAGES))
             for page in pages for host, top in zip(PLAIN_HOSTS, ("com", "org", "com", "org"))]
    return spark.createDataFrame(rows, "url string, label int")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits."""
    name = verdict = F.lit(None).cast("string")
    for site, prefix, decision in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(prefix)
        name, verdict = F.when(fits, site + prefix).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a leading mark; never empty.

    A text shorter than ``n`` is one gram. Each text is read once per size, in
    time that grows with its length.
    """
    def of(text: Column, mark: str) -> list[Column]:
        return [F.transform(F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{n}}}|^.{{0,{n - 1}}}\z))"), F.lit(1)),
                            lambda gram: F.concat(F.lit(mark), gram)) for n in SIZES]
    return F.concat(*of(host, "h"), *of(path, "p"))


def with_grams(urls: DataFrame, url: str = "url") -> DataFrame:
    host, path = url_parts(F.col(url))
    return urls.withColumns({"host": host, "path": path}).withColumn("grams", _grams(F.col("host"), F.col("path")))


def train_url_model(labelled: DataFrame, features: int = FEATURES, penalty: float = 1e-4) -> PipelineModel:
    """Fit the regression to a table of url and label; rows lacking either are left out."""
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features")
    rows = hashing.transform(with_grams(labelled.where("url is not null and label is not null")))
    model = LogisticRegression(regParam=penalty, maxIter=100, standardization=False,
                               probabilityCol="chance", aggregationDepth=2).fit(rows.select("features", "label"))
    return PipelineModel([hashing, model])


def judge_urls(urls: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] | None = None,
               url: str = "url") -> DataFrame:
    """Add host, path, rule, the model's score (1: unwanted) and the verdict, allow or block.

    Every row gets a verdict: repeated, null and very long urls too. All input
    columns stay, but for those with the name of an added one.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "score", "verdict")]
    # Packed into one column, input columns cannot clash with those of the model.
    packed = urls.select(F.struct("*").alias("own"), F.col(url).alias("url"))
    scored = model.transform(with_grams(packed))
    rule, verdict = rule_for(F.col("host"), F.col("path"), SITE_RULES if rules is None else rules)
    score = vector_to_array("chance")[1]
    return scored.select(*[F.col("own").getField(c).alias(c) for c in own], "host", "path", rule.alias("rule"), score.alias("score"),
                         F.coalesce(verdict, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crawled pages may enter the corpus, judged by their url."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, train_url_model(labelled_urls(spark))).drop("url")
