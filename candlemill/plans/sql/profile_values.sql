-- An aggregate expression: the time range, repeated times and nulls of a group of bars, as a struct.
{
    'first_ts': min(ts),
    'last_ts': max(ts),
    'duplicate_timestamps': count(ts) - count(DISTINCT ts),
    'null_open': count(ts) - count(open),
    'null_high': count(ts) - count(high),
    'null_low': count(ts) - count(low),
    'null_close': count(ts) - count(close),
    'null_adj_close': count(ts) - count(adj_close),
    'null_volume': count(ts) - count(volume)
}
