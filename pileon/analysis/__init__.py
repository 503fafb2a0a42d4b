"""Analytics on the score log and the audience. Every function returns the data for a table or chart."""
