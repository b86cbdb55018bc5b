"""Reference implementations of the portfolio jobs."""

from itertools import pairwise

from tests.brute_force.documents import (
    as_json,
    valid_files,
    group_by,
    number,
    records,
    upper,
)


def price(stock):
    return number(stock.one("price").text)


def has_bad_price(stock):
    return stock.one("price").text is not None and price(stock) is None


def listing(stock):
    key = stock.get("exchange"), upper(stock.one("symbol").text)
    return key if all(key) else None


def get_quotes_by_listing(data_dir):
    """Return `(file, price)` pairs grouped by listing, in arrival order."""
    quotes_by_listing = {}
    for file, _, stock in records(data_dir, "portfolio"):
        if listing(stock) and price(stock) is not None:
            quotes_by_listing.setdefault(listing(stock), []).append(
                (file, price(stock))
            )
    return quotes_by_listing


def portfolio_load(data_dir):
    for file in valid_files(data_dir, "portfolio"):
        if not any(map(has_bad_price, file.records)):
            for stock in file.records:
                yield stock.get("exchange"), stock.one("name").text, price(stock)


def portfolio_raw_landing(data_dir):
    for file, pos, stock in records(data_dir, "portfolio"):
        yield file.id, pos, file.root.get("xmlns:dt"), as_json(stock.tree())


def portfolio_declared_flatten(data_dir):
    for file, pos, stock in records(data_dir, "portfolio"):
        yield (
            file.id,
            pos,
            file.root.get("xmlns:dt"),
            stock.get("exchange"),
            stock.one("name").text,
            stock.one("symbol").text,
            stock.one("price").get("dt:dt"),
            stock.one("price").text,
        )


def portfolio_daily_prices(data_dir):
    for key, quotes in get_quotes_by_listing(data_dir).items():
        prev_close = None
        for price_day, day_quotes in group_by(
            quotes, lambda quote: quote[0].arrived.date()
        ).items():
            prices = [value for _, value in day_quotes]
            ohlc = prices[0], max(prices), min(prices), prices[-1]
            yield *key, price_day, *ohlc, len(prices), prev_close
            prev_close = prices[-1]


def portfolio_price_fill(data_dir):
    quotes_by_listing = get_quotes_by_listing(data_dir)
    for file, pos, stock in records(data_dir, "portfolio"):
        if listing(stock) and price(stock) is None:
            as_of_quotes = [(None, None, None)] + [
                (value, source.id, source.arrived)
                for source, value in quotes_by_listing.get(listing(stock), [])
                if source.arrived <= file.arrived
            ]
            yield file.id, pos, *listing(stock), *as_of_quotes[-1]


def portfolio_holding_changes(data_dir):
    files_by_sender = group_by(
        valid_files(data_dir, "portfolio"), lambda file: file.sender
    )
    files_by_sender.pop(None, None)
    for sender, files in files_by_sender.items():
        for prev_file, curr_file in pairwise(files):
            prev_holdings, curr_holdings = (
                {*map(listing, file.records)} - {None}
                for file in (prev_file, curr_file)
            )
            for key in prev_holdings ^ curr_holdings:
                yield curr_file.id, *key, sender, prev_file.id, (
                    "added" if key in curr_holdings else "removed"
                )


def latest_prices(data_dir):
    for key, quotes in get_quotes_by_listing(data_dir).items():
        (file, latest_price), prices = quotes[-1], [value for _, value in quotes]
        yield *key, latest_price, file.id, file.arrived, min(prices), max(prices), len(
            prices
        )
