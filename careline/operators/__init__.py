"""DataFrame-to-DataFrame transforms.

They read no path and create no session; apart from ``cleaning.assert_unique_rules``, which
runs one small job over the rule table, they run no action.
"""
