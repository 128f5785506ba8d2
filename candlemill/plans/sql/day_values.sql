-- An aggregate expression: a day's bar, as a struct, from its intraday bars.
{
    'open': first(open ORDER BY ts, ingest_seq) FILTER (open IS NOT NULL),
    'high': max(high),
    'low': min(low),
    'close': last(close ORDER BY ts, ingest_seq) FILTER (close IS NOT NULL),
    'adj_close': last(adj_close ORDER BY ts, ingest_seq) FILTER (adj_close IS NOT NULL),
    'volume': coalesce(sum(volume), 0)::BIGINT,
    'n_bars': count(*)
}
