"""Graph and market basket mining: identity resolution, product centrality and frequent itemsets."""
