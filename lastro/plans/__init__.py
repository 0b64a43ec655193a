"""Full and incremental jobs that span multiple layers, from landing files to Gold."""
