"""DataFrame transformations that process all accounts at once.

The data can be heavily skewed: one account, post or group of duplicates may make up a third of a table. `picking`,
`joins` and `ordering` provide primitives that spread such hot keys across tasks; the other modules build on them.
"""
