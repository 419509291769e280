from feedweir.cli import main

main()
