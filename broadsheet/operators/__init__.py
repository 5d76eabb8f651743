"""DataFrame-to-DataFrame transformations. Users are identified by a column, so one call processes all of them."""
