"""DataFrame operators. Each takes DataFrames plus column names or arguments and returns
a DataFrame; nothing here runs an action unless its docstring says it stores a result."""
