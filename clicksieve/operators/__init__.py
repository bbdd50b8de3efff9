"""DataFrame transformations.

Unless documented otherwise, `events` means complete events: rows with non-null `unix_time`,
`category_id`, `ip` and `type`, as returned by `operators.events.filter_complete` and the decoders.
"""
