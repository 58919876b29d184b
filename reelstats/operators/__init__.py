"""DataFrame-to-DataFrame operators. Each takes typed input relations and returns a
relation; none collects data to the driver or writes anything."""
